"""Read Parquet footer metadata in parallel, without scanning row data."""

from __future__ import annotations

from pyspark.sql import DataFrame


def with_column_metadata(files_df: DataFrame) -> DataFrame:
    """Expand each row into one row per column of the file at its ``path``, adding the lowercase
    ``column_name``, the ``data_type`` and the ``stored_bytes``.

    Spark exposes only one merged schema per read, so the footers are read with Arrow.
    """

    # Nested so that it is pickled by value and executors do not need this package installed.
    def read_footers(batches):
        import re
        from collections import Counter
        from urllib.parse import quote

        import pyarrow as pa
        import pyarrow.parquet as pq
        from pyarrow.fs import FileSystem
        from pyspark.sql.pandas.types import from_arrow_type

        for batch in batches:
            for row_index, path in enumerate(batch.column("path").to_pylist()):
                uri = re.sub(r"^s3[an]:", "s3:", quote(path, safe="/:@="))
                filesystem, fs_path = FileSystem.from_uri(uri)
                footer = pq.read_metadata(fs_path, filesystem=filesystem)
                sizes = Counter()
                for row_group in map(footer.row_group, range(footer.num_row_groups)):
                    for chunk in map(row_group.column, range(row_group.num_columns)):
                        sizes[chunk.path_in_schema] += chunk.total_compressed_size
                fields = footer.schema.to_arrow_schema()
                types = [
                    from_arrow_type(f.type, prefer_timestamp_ntz=True) for f in fields
                ]
                yield (
                    batch.take([row_index] * len(fields))
                    .append_column(
                        "column_name", pa.array([f.name.lower() for f in fields])
                    )
                    .append_column(
                        "data_type", pa.array([t.simpleString() for t in types])
                    )
                    .append_column(
                        "stored_bytes", pa.array([sizes[f.name] for f in fields])
                    )
                )

    metadata_ddl = "column_name string, data_type string, stored_bytes bigint"
    return files_df.mapInArrow(
        read_footers, f"{files_df.schema.toDDL()}, {metadata_ddl}"
    )
