"""Ingest specs from an editable YAML file, so that tables can change without touching code.

::

    defaults:
      truncate: true            # false appends to the targets instead of replacing them
    tables:
      - key: pagos
        source: expediente_fase
        target: pagos
        columns: [ANO_EJE, PROVEEDOR, MONTO]
        field_map: {PROVEEDOR: RUC, MONTO: MONTO_NACI}      # column to source field
        filters: {ANO_EJE: __YEARS__, FASE: [G], RUC: null} # the year window, allowed values, not null
"""

from __future__ import annotations

import yaml
from pyspark.sql import SparkSession

from erario.plans.specs import YEARS_TOKEN, IngestSpec

TABLE_FIELDS = {"key", "source", "target", "columns", "filters", "field_map"}


def _problems(content: object) -> list[str]:
    if not isinstance(content, dict) or not isinstance(content.get("tables"), list) or not content["tables"]:
        return ["'tables' must list at least one table"]
    found = [f"unknown entry {name!r}" for name in content if name not in ("defaults", "tables")]
    defaults = content.get("defaults") or {}
    if not isinstance(defaults, dict) or set(defaults) - {"truncate"} or not isinstance(defaults.get("truncate", True), bool):
        found.append("'defaults' may only hold truncate: true or false")
    keys, targets = [], []
    for n, table in enumerate(content["tables"], start=1):
        if not isinstance(table, dict):
            found.append(f"table {n} is not a mapping")
            continue
        label = f"table {table.get('key', n)!r}"
        found += [f"{label}: unknown entry {name!r}" for name in table if name not in TABLE_FIELDS]
        found += [f"{label}: {name} must be text" for name in ("key", "source", "target")
                  if not isinstance(table.get(name), str) or not table[name]]
        keys.append(table.get("key"))
        targets.append(table.get("target"))
        columns, field_map, filters = table.get("columns"), table.get("field_map") or {}, table.get("filters") or {}
        if not isinstance(columns, list) or not columns or not all(isinstance(c, str) and c for c in columns):
            found.append(f"{label}: columns must list names")
            columns = []
        elif len({c.lower() for c in columns}) < len(columns):
            found.append(f"{label}: a column is listed twice")
        if not isinstance(field_map, dict) or not all(isinstance(v, str) for v in field_map.values()):
            found.append(f"{label}: field_map must map columns to source fields")
        else:
            found += [f"{label}: field_map names {c!r}, which is no column" for c in field_map if c not in columns]
        if not isinstance(filters, dict):
            found.append(f"{label}: filters must map fields to values")
        else:
            found += [f"{label}: the filter of {field!r} must be a list, null or {YEARS_TOKEN}" for field, values in filters.items()
                      if values is not None and values != YEARS_TOKEN and not isinstance(values, list)]
    for what, names in (("key", keys), ("target", targets)):
        found += [f"two tables share the {what} {name!r}" for name in sorted({str(n) for n in names if names.count(n) > 1})]
    return found


def parse_specs(text: str) -> tuple[tuple[IngestSpec, ...], bool]:
    """The specs of a file's text, and whether they append. An invalid text raises before anything is loaded."""
    try:
        content = yaml.safe_load(text)
    except yaml.YAMLError as error:
        raise ValueError(f"the spec file is no valid YAML: {error}") from error
    if problems := _problems(content):
        raise ValueError("the spec file is invalid: " + "; ".join(problems))
    specs = tuple(IngestSpec(
        key=table["key"], source=table["source"].removesuffix(".dbf").removesuffix(".parquet"), target=table["target"],
        columns=tuple(c.lower() for c in table["columns"]),
        field_map={c.lower(): (table.get("field_map") or {}).get(c, c) for c in table["columns"]},
        filters=table.get("filters") or {}, source_types=True) for table in content["tables"])
    return specs, not (content.get("defaults") or {}).get("truncate", True)


def read_specs(spark: SparkSession, path: str) -> tuple[tuple[IngestSpec, ...], bool]:
    """:func:`parse_specs` of a file in any store that Spark reads."""
    return parse_specs(spark.read.text(path, wholetext=True).first()[0])
