"""A directory of Parquet input tables that can be queried with DuckDB."""

from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from hopline.queries import sql
from hopline.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "BINARY": pa.binary(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}


def to_arrow_table(table_name: str, rows: list[tuple | dict]) -> pa.Table:
    fields = (field.split() for field in SCHEMAS[table_name].split(", "))
    schema = pa.schema(
        [(column, _ARROW_TYPES[sql_type]) for column, sql_type in fields]
    )
    return pa.Table.from_pylist(
        [
            row if isinstance(row, dict) else dict(zip(schema.names, row))
            for row in rows
        ],
        schema,
    )


class Dataset:
    def __init__(self, data_dir: Path):
        self.path = str(data_dir)
        self._duck = duckdb.connect(config={"threads": 2})
        for name in SCHEMAS:
            self._duck.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        self.rows = cache(self._rows)

    @classmethod
    def write(cls, data_dir: Path, tables: dict[str, list]) -> "Dataset":
        """Write the tables as Parquet and return the dataset. Omitted tables are written empty."""
        data_dir.mkdir(parents=True, exist_ok=True)
        for name in SCHEMAS:
            pq.write_table(
                to_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
            )
        return cls(data_dir)

    def replacing(self, data_dir: Path, **tables: list) -> "Dataset":
        return Dataset.write(
            data_dir, {name: tables.get(name, self.rows(name)) for name in SCHEMAS}
        )

    def _rows(self, name: str) -> list[dict]:
        """Return the rows of an input table, or the result of one of the library's SQL statements."""
        statement = (
            f"SELECT * FROM {name}" if name in SCHEMAS else sql.build_statement(name)
        )
        return pa.table(self._duck.sql(statement)).to_pylist()
