"""Judge documents by a table of thresholds, in one projection of built-in functions."""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    concat_ws,
    flatten,
    get,
    inline_outer,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from stumpline.llm.columns import WORD_PATTERN, let, text_or_empty

# The commonest function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a and are as at be by for from have in is it of on that the this to was with
    als auf das dem den der des die ein eine für im ist mit nicht sich und von zu
    au avec dans de du en est et la le les par pas pour que qui sur un une
    al con del el es las lo los no para por se su una y
    """.split())

_SYMBOL = r"[#*$%&|<>]"
_BULLET = r"\A[ \t]*[-*•‣◦]"
_ELLIPSIS = r"(\.\.\.|…)[ \t\r]*\z"
_WINDOW_WORDS = 3


@dataclass(frozen=True)
class Rule:
    """Demands that a ``count``, or its percentage of the count ``per``, is within bounds.

    The bounds themselves pass. Percentages are compared by multiplying out, so that no rounding
    decides a tie.
    """

    name: str
    count: str
    per: str | None = None
    least: float | None = None
    most: float | None = None

    def is_broken(self, counts: Column) -> Column:
        """Whether a struct of counts breaks the rule."""
        value = counts[self.count] * (100 if self.per else 1)
        unit = counts[self.per] if self.per else lit(1)
        too_low = lit(False) if self.least is None else value < unit * self.least
        return too_low if self.most is None else too_low | (value > unit * self.most)


# Rules that any corpus needs: a text must be neither a fragment nor mostly repetition.
BASE_RULES = (
    Rule("too_short", "n_words", least=50),
    Rule("repeated_words", "n_repeat_words", per="n_words", most=50),
)
DEFAULT_RULES = (
    *BASE_RULES,
    Rule("word_length", "word_chars", per="n_words", least=300, most=1200),
    Rule("symbols", "n_symbols", per="n_words", most=10),
    Rule("few_stop_words", "n_stop_words", per="n_words", least=3),
    Rule("repeated_lines", "dup_line_chars", per="line_chars", most=30),
    Rule("bullet_lines", "n_bullet_lines", per="n_lines", most=90),
    Rule("ellipsis_lines", "n_ellipsis_lines", per="n_lines", most=30),
)


def with_rule_verdict(
    documents: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Add the counts below, the names of the ``failed_rules``, and ``kept`` if there are none.

    - ``n_words``, ``word_chars`` (code points in words), ``n_stop_words`` (also capitalised).
    - ``n_symbols``: characters among ``#*$%&|<>``.
    - ``n_repeat_words``: words in a window of three words that occurs twice or more.
    - ``n_lines`` and ``line_chars``, of lines with a word; ``n_dup_lines`` and ``dup_line_chars``,
      of those that equal an earlier one; ``n_bullet_lines`` and ``n_ellipsis_lines``.

    A null, empty or blank text has all counts 0, and so is too short. Nothing is shuffled.
    """

    def judge(counts: Column) -> Column:
        broken = [when(rule.is_broken(counts), rule.name) for rule in rules]
        failed = array_compact(array(*broken).cast("array<string>"))
        return counts.withField("failed_rules", failed).withField(
            "kept", size(failed) == 0
        )

    # Unlike picking the fields one by one, ``inline`` evaluates the struct a single time.
    verdict = inline_outer(
        transform(array(_compute_text_counts(text_or_empty(), stop_words)), judge)
    )
    return documents.drop(*documents.select(verdict).columns).select("*", verdict)


def _compute_text_counts(text: Column, stop_words: Collection[str]) -> Column:
    spellings = sorted(
        {form for word in stop_words for form in (word, word.capitalize())}
    )

    def characters(strings: Column) -> Column:
        return length(concat_ws("", strings))

    def measure(words: Column, lines: Column) -> Column:
        different = array_distinct(lines)
        counts = {
            "n_words": size(words),
            "word_chars": characters(words),
            "n_stop_words": size(F.filter(words, lambda word: word.isin(spellings))),
            "n_symbols": regexp_count(text, lit(_SYMBOL)),
            "n_repeat_words": _count_words_in_repeated_ngrams(words),
            "n_lines": size(lines),
            "line_chars": characters(lines),
            "n_dup_lines": size(lines) - size(different),
            "dup_line_chars": characters(lines) - characters(different),
            "n_bullet_lines": size(F.filter(lines, lambda line: line.rlike(_BULLET))),
            "n_ellipsis_lines": size(
                F.filter(lines, lambda line: line.rlike(_ELLIPSIS))
            ),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    all_words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    all_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        all_words, lambda words: let(all_lines, lambda lines: measure(words, lines))
    )


def _count_words_in_repeated_ngrams(words: Column) -> Column:
    """Count the words that are covered by windows with a twin.

    Sorting numbers is much cheaper than sorting text. So hashes first rule out most windows, and
    only the rest are compared by their words.
    """

    def window(start: Column) -> list[Column]:
        return [words[start + step] for step in range(_WINDOW_WORDS)]

    def hashed(start: Column) -> Column:
        return shiftleft(xxhash64(*window(start)), 32) + start

    def spelt_out(number: Column) -> Column:
        start = number.bitwiseAND(2**31 - 1).cast("int")
        return struct(
            concat_ws(" ", *window(start)).alias("content"), start.alias("start")
        )

    def positions(one: Column) -> Column:
        return array(*(one["start"] + step for step in range(_WINDOW_WORDS)))

    last_start = size(words) - _WINDOW_WORDS
    numbers = transform(sequence(lit(0), last_start), hashed)
    suspects = _find_duplicates(numbers, lambda number: shiftright(number, 32))
    repeated = _find_duplicates(
        transform(suspects, spelt_out), lambda one: one["content"]
    )
    covered = array_distinct(flatten(transform(repeated, positions)))
    return when(last_start > 0, size(covered)).otherwise(0)


def _find_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
    """The items whose key another one has too. Items must sort by their key first."""

    def among(in_order: Column) -> Column:
        def has_twin(item: Column, place: Column) -> Column:
            return key(item).isin(
                *(key(get(in_order, place + step)) for step in (-1, 1))
            )

        return F.filter(in_order, has_twin)

    return let(sort_array(items), among)
