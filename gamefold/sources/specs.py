"""Configured table specs: validation and the schemas they declare.

A spec names a logical table, the folder prefix of its landed files, whether
its schema is inferred or declared (column names with ``int``, ``str`` or
``double`` types), whether files start with a header, and the cleaning policy.
The spec table is configuration with a handful of rows, so resolving one spec
brings its row to the driver; all data work stays on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gamefold.schemas import DECLARED_TYPES, NULL_POLICIES


def validate_specs(specs: DataFrame) -> DataFrame:
    """One row per spec: ``spec_id, name, valid, reason``.

    Checks, in order, the first failing one giving the reason:
    ``missing columns``, ``length mismatch``, ``unknown type`` (declared specs
    only), ``unknown policy``, ``duplicate name`` (an earlier spec_id has it).
    """
    declared = ~F.col("autodetect")
    known = F.array(*[F.lit(t) for t in DECLARED_TYPES])
    earlier = Window.partitionBy("name").orderBy("spec_id")
    reason = (
        F.when(
            declared
            & (F.col("columns").isNull() | F.col("types").isNull()
               | (F.size("columns") == 0) | (F.size("types") == 0)),
            F.lit("missing columns"),
        )
        .when(declared & (F.size("columns") != F.size("types")), F.lit("length mismatch"))
        .when(
            declared & ~F.forall("types", lambda t: F.array_contains(known, t).eqNullSafe(True)),
            F.lit("unknown type"),
        )
        .when(~F.col("handle_nulls").isin(*NULL_POLICIES), F.lit("unknown policy"))
        .when(F.row_number().over(earlier) > 1, F.lit("duplicate name"))
    )
    return specs.select(
        F.col("spec_id").cast("int").alias("spec_id"),
        "name",
        reason.isNull().alias("valid"),
        reason.alias("reason"),
    )


@dataclass(frozen=True)
class TableSpec:
    spec_id: int
    name: str
    location: str
    autodetect: bool
    has_header: bool
    columns: list[str] | None
    types: list[str] | None
    handle_nulls: str

    def declared_schema(self) -> T.StructType:
        if self.autodetect or not self.columns or not self.types:
            raise ValueError(f"spec {self.spec_id} ({self.name}) declares no schema")
        if len(self.columns) != len(self.types):
            raise ValueError(f"spec {self.spec_id} ({self.name}) has {len(self.columns)} columns "
                             f"but {len(self.types)} types")
        return T.StructType(
            [T.StructField(c, DECLARED_TYPES[t]) for c, t in zip(self.columns, self.types)]
        )


class InvalidSpec(ValueError):
    """A table spec that cannot be loaded."""


def resolve_spec(specs: DataFrame, name: str) -> TableSpec:
    """The valid spec named ``name`` with the smallest spec_id.

    Raises :class:`InvalidSpec` when every spec of that name is invalid, so an
    invalid spec is never loaded.
    """
    checked = specs.join(validate_specs(specs).drop("name"), "spec_id")
    rows = (
        checked.where(F.col("name") == name)
        .orderBy(F.col("valid").desc(), "spec_id")
        .limit(1)
        .collect()
    )
    if not rows:
        raise InvalidSpec(f"no table spec named {name!r}")
    row = rows[0]
    if not row["valid"]:
        raise InvalidSpec(f"table spec {row['spec_id']} ({name}) is invalid: {row['reason']}")
    return TableSpec(
        spec_id=row["spec_id"],
        name=row["name"],
        location=row["location"],
        autodetect=row["autodetect"],
        has_header=row["has_header"],
        columns=list(row["columns"]) if row["columns"] is not None else None,
        types=list(row["types"]) if row["types"] is not None else None,
        handle_nulls=row["handle_nulls"],
    )
