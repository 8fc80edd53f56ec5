"""Reference SQL files shipped beside the jobs they describe.

Each ``<job>.sql`` states in DuckDB SQL what a job returns, over tables named as
the raw extracts and catalogs. Tests compare the jobs with them. The marker
``@current_movements@`` stands for the common table expression ``cur`` of
current movements with all columns; ``@current_movements:A,B@`` for the same
over the key, the ordering columns and columns A and B only, ties broken by
those columns in table order, as the jobs that read only those columns do.
"""

from __future__ import annotations

import re
from pathlib import Path

_MARKER = re.compile(r"@current_movements(?::([A-Z0-9_,]+))?@")

# Columns of the raw spending-movement extract in table order; the ones that are not text.
MOVEMENT_COLUMNS = (
    "ANO_EJE", "SEC_EJEC", "EXPEDIENTE", "CICLO", "FASE", "SECUENCIA", "CORRELATIV", "COD_DOC",
    "NUM_DOC", "FECHA_DOC", "MONEDA", "TIPO_CAMBI", "MONTO", "MONTO_SALD", "MONTO_NACI",
    "MONTO_EXTR", "FECHA_ING", "USUARIO_IN", "FECHA_MOD", "USUARIO_MO", "NUM_RECORD", "SERIE_DOC",
    "GRUPO", "EDICION", "ANO_CTA_CT", "BANCO", "CTA_CTE", "FECHA_AUTO", "COD_MENSA", "ESTADO_CTB",
    "ESTADO_CT2", "ESTADO", "ESTADO_ANT", "ARCHIVO", "REG_MULTIP", "CTA_BCO_EJ", "FLG_INTERF",
    "IND_CONTAB", "TIPO_CAMB2", "COD_DOC_B", "FECHA_DOC_", "NUM_DOC_B", "FECHA_BD_O", "MES_AFECTA",
    "SECUENCIA_", "FECHA_CREA", "FECHA_MODI", "USUARIO_CR", "USUARIO_M2", "FECHA_AUT2", "VERIFICA_1",
)
NOT_TEXT = {"FECHA_DOC", "TIPO_CAMBI", "MONTO", "MONTO_SALD", "MONTO_NACI", "MONTO_EXTR",
            "FECHA_ING", "FECHA_MOD", "FECHA_AUTO", "TIPO_CAMB2", "FECHA_DOC_", "FECHA_BD_O",
            "FECHA_CREA", "FECHA_MODI", "FECHA_AUT2"}
KEY = ("ANO_EJE", "SEC_EJEC", "EXPEDIENTE", "CICLO", "FASE", "SECUENCIA", "CORRELATIV")
ORDER = ("FECHA_MODI", "FECHA_MOD", "MONTO_NACI", "ESTADO")


def current_movements_cte(columns: list[str] | None = None) -> str:
    """The ``cur`` CTE: latest version per movement key, null tokens as null."""
    wanted = None if columns is None else set(KEY) | set(ORDER) | set(columns)
    kept = [c for c in MOVEMENT_COLUMNS if wanted is None or c in wanted]
    rest = [c for c in kept if c not in KEY and c not in ORDER]
    select = ",\n            ".join(
        c if c in NOT_TEXT else f"CASE WHEN {c} IN ('', 'None', '\\N') THEN NULL ELSE {c} END AS {c}"
        for c in kept)
    order = ", ".join(f"{c} DESC NULLS LAST" for c in list(ORDER) + rest)
    return f"""cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY {", ".join(KEY)}
            ORDER BY {order}) AS rn
        FROM (SELECT
            {select}
        FROM expediente_secuencia) normalized
    ) ranked WHERE rn = 1
)"""


def load_sql(folder: Path, name: str) -> str:
    text = (folder / f"{name}.sql").read_text(encoding="utf-8")

    def expand(match: re.Match) -> str:
        cols = match.group(1)
        return current_movements_cte(cols.split(",") if cols else None)

    return _MARKER.sub(expand, text)
