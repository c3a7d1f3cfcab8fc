"""Per-stage and end-to-end tests for the corpus pipeline."""

from pyspark.sql.functions import lit

import corpus_pipeline
from stumpline.llm import __main__ as command_line
from stumpline.sources.datasets import create_local_df, write_table
from stumpline.sources.workspace import materialised
from tests.llm.support import make_corpus, generate_low_quality_text, generate_prose
from tests.support import values

LABELS_SCHEMA = "doc_id long, quality int, toxic int"
TO_GREEK = str.maketrans("adefghilnorstyADEHILORST", "αδεφγηιλνορστυΑΔΕΗΙΛΟΡΣΤ")


def test_each_stage_drops_expected_documents(spark, tmp_path):
    clean = [
        (n, generate_prose(n, 150 + n), "en", "wiki" if n % 4 == 0 else "web")
        for n in range(200)
    ]
    low_quality = [
        (200 + n, generate_low_quality_text(n), "en", "web") for n in range(60)
    ] + [(260, None), (261, "")]
    unknown_lang = [(300, generate_prose(300, 200).translate(TO_GREEK), None, "web")]
    duplicates = [
        (400, clean[1][1], "en", None),
        (401, clean[2][1] + " the end"),
        clean[3],
    ]
    docs = make_corpus(
        spark, clean + low_quality + unknown_lang + duplicates
    ).withColumn("score", lit("own"))
    labels = create_local_df(
        spark, [(n, int(n < 200), 0) for n in range(0, 260, 2)], LABELS_SCHEMA
    )
    write_table(labels, str(tmp_path), "labels")

    doc_counts, columns = {}, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialised(stage(spark, docs, str(tmp_path)))
        doc_counts[name] = {
            doc_id: count for (doc_id,), count in values(docs, "doc_id").items()
        }
        columns[name] = docs.columns

    assert doc_counts["quality_classifier"].keys() == {*range(200), 300, 400, 401}
    assert doc_counts["language_id"].keys() == {*range(200), 400, 401}
    assert doc_counts["near_duplicates"] == dict.fromkeys(range(200), 1)
    mixed_counts = doc_counts["source_mixing"]
    assert {mixed_counts[n] for n in range(0, 200, 4)} == {2, 3}
    assert {mixed_counts.get(n, 0) for n in range(200) if n % 4} == {0, 1}
    assert doc_counts["packing"] == mixed_counts
    assert columns["source_mixing"] == ["doc_id", "text", "lang", "source", "score"]


def test_empty_input_produces_empty_output(spark, tmp_path):
    write_table(make_corpus(spark, []), str(tmp_path), "documents")
    write_table(create_local_df(spark, [], LABELS_SCHEMA), str(tmp_path), "labels")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_job_runs_from_command_line(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda name: spark)
    write_table(make_corpus(spark, [(1, "two words")]), str(tmp_path), "documents")
    command_line.main(
        ["token_counts", "--data", str(tmp_path), "--output", f"{tmp_path}/counts"]
    )
    assert spark.read.parquet(f"{tmp_path}/counts").collect() == [(1, 9, 2, False)]
