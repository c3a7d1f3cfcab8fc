"""Count rows while they are written."""

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count, lit


def inserted_count(rows: DataFrame, write: Callable[[DataFrame], None]) -> int:
    """Call ``write`` on ``rows`` and return the number of rows written.

    An ``Observation`` collects the count during the write, which avoids a second scan and keeps
    the count consistent with the stored data.
    """
    observation = Observation()
    write(rows.observe(observation, count(lit(1)).alias("rows")))
    return observation.get["rows"]
