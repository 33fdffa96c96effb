"""Read a table's date statistics from file footers on the executors, without scanning rows."""

from collections.abc import Sequence
from datetime import date

import pyarrow as pa
import pyarrow.dataset as ds
from pyspark.sql import SparkSession
from pyspark.sql.functions import explode, udf

_FILES_PER_TASK = 200
_AGGREGATE_PUSHDOWN_CONF = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
    "spark.sql.orc.aggregatePushdown": "true",
}


def create_aggregate_pushdown_session(spark: SparkSession) -> SparkSession:
    """Clone the session with aggregate pushdown enabled, so count, min and max use file statistics."""
    pushdown_session = spark.newSession()
    inherited_conf = pushdown_session.conf.getAll
    for name, value in (spark.conf.getAll | _AGGREGATE_PUSHDOWN_CONF).items():
        if inherited_conf.get(name) != value:
            pushdown_session.conf.set(name, value)
    return pushdown_session


def read_row_group_dates(
    spark: SparkSession, files: Sequence[str], column: str
) -> list[date] | None:
    """Return the distinct dates from Parquet row group statistics.

    Return None if any row group has multiple dates or no statistics, or if Arrow cannot read a file.
    """

    # Nested so it is serialized with the task and executors do not need this package installed.
    def read_file_dates(path: str) -> list[date | None]:
        try:
            (fragment,) = ds.dataset(
                path.removeprefix("file://"), format="parquet"
            ).get_fragments()
            row_group_stats = [
                group.statistics.get(column, {})
                for group in fragment.row_groups
                if group.num_rows
            ]
        except (OSError, ValueError):
            return [None]
        return list(
            {
                stats.get("min") if stats.get("min") == stats.get("max") else None
                for stats in row_group_stats
            }
        )

    paths_df = spark.createDataFrame(pa.table({"path": files})).repartition(
        len(files) // _FILES_PER_TASK + 1
    )
    date_rows = (
        paths_df.select(
            explode(udf(read_file_dates, "array<date>", useArrow=True)("path"))
        )
        .distinct()
        .collect()
    )
    dates = [day for (day,) in date_rows]
    return None if None in dates else sorted(dates)
