"""The raw column layout and the star model derived from it.

``raw_layout`` lists the 50 columns of the raw sales table in order, the type
each column gets when staged, and the star dimension (with attribute position)
it belongs to.  Everything that depends on column names is derived from it, so a
layout change does not need code changes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

# Star dimensions built from whole attribute tuples, with their key columns.
ENTITY_KEYS = {
    "customers": "customer_key",
    "sellers": "seller_key",
    "products": "product_key",
    "stores": "store_key",
    "suppliers": "supplier_key",
}
DATES = "dates"


@dataclass(frozen=True)
class Dimension:
    """One entity dimension: its table name, key column and attributes in order."""

    name: str
    key: str
    attributes: tuple[str, ...]

    @property
    def table(self) -> str:
        return f"dim_{self.name}"


@dataclass(frozen=True)
class RawLayout:
    """Column order, staged types and dimension membership of the raw table."""

    columns: tuple[str, ...]
    staged_types: dict
    dim_columns: dict

    @classmethod
    def from_rows(cls, rows) -> "RawLayout":
        rows = sorted(rows, key=lambda r: r["col_pos"])
        columns = tuple(r["col_name"] for r in rows)
        types = {r["col_name"]: r["staged_type"] for r in rows}
        dims: dict[str, list] = {}
        for r in rows:
            if r["dim_name"] is not None:
                dims.setdefault(r["dim_name"], []).append(r)
        # Attribute order: dim_pos, a missing position after the others, then col_pos.
        def order(r):
            return (r["dim_pos"] is None, r["dim_pos"] or 0, r["col_pos"])

        dim_columns = {
            k: tuple(r["col_name"] for r in sorted(v, key=order)) for k, v in dims.items()
        }
        return cls(columns, types, dim_columns)

    @classmethod
    def from_table(cls, layout: DataFrame) -> "RawLayout":
        """Read the layout table; it is fixed metadata of one row per raw column."""
        rows = layout.select("col_pos", "col_name", "staged_type", "dim_name", "dim_pos").collect()
        return cls.from_rows([r.asDict() for r in rows])

    @property
    def converted(self) -> tuple[str, ...]:
        """Raw columns whose staged type is not text, in layout order."""
        return tuple(c for c in self.columns if self.staged_types[c] != "string")

    def dimension(self, name: str) -> Dimension:
        return Dimension(name, ENTITY_KEYS[name], self.dim_columns[name])

    def types_of(self, dimension: str) -> dict[str, str]:
        """Staged type of each attribute of a dimension."""
        return {c: self.staged_types[c] for c in self.dim_columns[dimension]}

    @property
    def dimensions(self) -> tuple[Dimension, ...]:
        return tuple(self.dimension(n) for n in ENTITY_KEYS)

    @property
    def date_column(self) -> str:
        (col,) = self.dim_columns[DATES]
        return col
