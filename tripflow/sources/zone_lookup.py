"""Read and write the zone lookup as a quoted CSV file with a header."""

from __future__ import annotations

from itertools import starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.filesystem import Location
from tripflow.operators.frames import create_small_frame

ZONE_COLUMNS = {
    "locationid": "bigint",
    "borough": "string",
    "zone_name": "string",
    "service_zone": "string",
}

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_zone_csv(file: Location) -> DataFrame:
    """Read the lookup by column name, accepting ``zone`` as an alias for ``zone_name``.

    Only an unquoted empty field is null: ``""``, ``NA`` and ``N/A`` are read as strings.
    """
    reader = file.spark.read.options(**_CSV_OPTIONS, multiLine=True, nullValue="\0")
    raw_df = reader.csv(file.path).withColumnRenamed("zone", "zone_name")
    return raw_df.select(
        *[F.col(c).cast(dtype).alias(c) for c, dtype in ZONE_COLUMNS.items()]
    )


def write_zone_csv(lookup_df: DataFrame, folder: Location) -> Location:
    """Write the lookup as one CSV file, quoting the header and strings so it round-trips."""

    def format_field(name: str, dtype: str) -> Column:
        text = F.col(name).cast("string")
        if dtype == "string":
            text = F.concat(
                F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"')
            )
        return F.coalesce(text, F.lit(""))

    header = ",".join(f'"{name}"' for name in ZONE_COLUMNS)
    header_df = create_small_frame(
        folder.spark, [(header, 0)], {"line": "string", "place": "int"}
    )
    lines_df = lookup_df.select(
        F.concat_ws(",", *starmap(format_field, ZONE_COLUMNS.items())), F.lit(1)
    )
    sorted_df = header_df.union(lines_df).repartition(1).sortWithinPartitions("place")
    sorted_df.select("line").write.text(folder.path)
    return folder
