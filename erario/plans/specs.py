"""Declarative ingest specs of the eight extracts.

A spec names the extract, its staging table, an optional filter on raw field
names and values, the staging columns in load order and a ``field_map`` from
staging column to raw field. A staging column without a map entry reads the raw
field of its own name in upper case; if that field does not exist (dBASE cuts
field names to 10 characters) the column loads as null.

The column lists and maps below are the staging layout the marts are written
against; they must stay exactly as they are.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

YEARS_TOKEN = "__YEARS__"


@dataclass(frozen=True)
class IngestSpec:
    key: str
    source: str
    target: str
    columns: tuple[str, ...]
    field_map: dict[str, str] = field(default_factory=dict)
    filters: dict | None = None
    source_types: bool = False      # columns take their raw field's type instead of the staging layout's

    def source_field(self, column: str) -> str:
        return self.field_map.get(column, column.upper())


def staging_type(column: str) -> T.DataType:
    """Type of a staging column, by the naming rule of the staging layout."""
    if column.startswith("tipo_cambio"):
        return T.DecimalType(19, 6)
    if column.startswith("monto") or column == "saldo_nacional":
        return T.DecimalType(19, 2)
    if column.startswith("fecha_") or column == "mejor_fecha":
        return T.DateType()
    return T.StringType()


# Staging columns and field maps of the eight extracts (staging <- raw field).
SPECS: tuple[IngestSpec, ...] = (
    IngestSpec(
        key="certificado", source="certificado", target="certificado",
        columns=(
            "ano_eje", "certificado", "sec_ejec", "tipo_certificado", "estado_registro", "cod_error",
            "cod_mensa", "estado_envio"),
        field_map={"certificado": "CERTIFICAD", "tipo_certificado": "TIPO_CERTI",
                   "estado_registro": "ESTADO_REG", "estado_envio": "ESTADO_ENV"},
        filters={"ANO_EJE": YEARS_TOKEN, "ESTADO_REG": ["A"], "TIPO_CERTI": ["2"]},
    ),
    IngestSpec(
        key="certificado_fase", source="certificado_fase", target="certificado_fase",
        columns=(
            "ano_eje", "sec_ejec", "certificado", "secuencia", "secuencia_padre", "fuente_financ", "etapa",
            "tipo_id", "ruc", "es_compromiso", "monto", "monto_comprometido", "monto_nacional", "glosa",
            "estado_registro", "cod_error", "cod_mensa", "estado_envio", "saldo_nacional", "ind_anulacion",
            "tipo_financiamiento", "tipo_operacion", "sec_area"),
        field_map={"certificado": "CERTIFICAD", "secuencia_padre": "SECUENCIA_",
                   "fuente_financ": "FUENTE_FIN", "es_compromiso": "ES_COMPROM",
                   "monto_comprometido": "MONTO_COMP", "monto_nacional": "MONTO_NACI",
                   "estado_registro": "ESTADO_REG", "estado_envio": "ESTADO_ENV",
                   "saldo_nacional": "SALDO_NACI", "ind_anulacion": "IND_ANULAC",
                   "tipo_financiamiento": "TIPO_FINAN", "tipo_operacion": "TIPO_OPERA"},
        filters={"ANO_EJE": YEARS_TOKEN},
    ),
    IngestSpec(
        key="certificado_secuencia", source="certificado_secuencia", target="certificado_secuencia",
        columns=(
            "ano_eje", "sec_ejec", "certificado", "secuencia", "correlativo", "cod_doc", "num_doc",
            "fecha_doc", "estado_registro", "estado_envio", "ind_certificacion", "estado_registro2",
            "estado_envio2", "monto", "monto_comprometido", "monto_nacional", "moneda", "tipo_cambio",
            "cod_error", "cod_mensa", "tipo_registro", "fecha_bd_oracle", "estado_ctb", "secuencia_solicitud",
            "fecha_creacion_clt", "fecha_modificacion_clt", "flg_interfase"),
        field_map={"certificado": "CERTIFICAD", "correlativo": "CORRELATIV",
                   "estado_registro": "ESTADO_REG", "estado_envio": "ESTADO_ENV",
                   "ind_certificacion": "IND_CERTIF", "monto_comprometido": "MONTO_COMP",
                   "monto_nacional": "MONTO_NACI", "tipo_cambio": "TIPO_CAMBI",
                   "tipo_registro": "TIPO_REGIS", "fecha_bd_oracle": "FECHA_BD_O",
                   "fecha_creacion_clt": "FECHA_CREA", "fecha_modificacion_clt": "FECHA_MODI"},
        filters={"ANO_EJE": YEARS_TOKEN},
    ),
    IngestSpec(
        key="certificado_meta", source="certificado_meta", target="certificado_meta",
        columns=(
            "ano_eje", "sec_ejec", "certificado", "secuencia", "correlativo", "id_clasificador", "sec_func",
            "monto", "monto_comprometido", "monto_nacional", "estado_registro", "cod_error", "cod_mensa",
            "estado_envio", "monto_nacional_ajuste", "sys_cod_clasif", "sys_id_clasificador"),
        field_map={"certificado": "CERTIFICAD", "correlativo": "CORRELATIV",
                   "id_clasificador": "ID_CLASIFI", "monto_comprometido": "MONTO_COMP",
                   "monto_nacional": "MONTO_NACI", "estado_registro": "ESTADO_REG",
                   "estado_envio": "ESTADO_ENV", "monto_nacional_ajuste": "MONTO_NAC2"},
        filters={"ANO_EJE": YEARS_TOKEN},
    ),
    IngestSpec(
        key="expediente_fase", source="expediente_fase", target="expediente_fase",
        columns=(
            "ano_eje", "sec_ejec", "expediente", "ciclo", "fase", "secuencia", "secuencia_padre",
            "secuencia_anterior", "mes_ctb", "monto_nacional", "monto_saldo", "origen", "fuente_financ",
            "mejor_fecha", "tipo_id", "ruc", "tipo_pago", "tipo_recurso", "tipo_compromiso", "organismo",
            "proyecto", "estado", "estado_envio", "archivo", "tipo_giro", "tipo_financiamiento",
            "cod_doc_ref", "fecha_doc_ref", "num_doc_ref", "certificado", "certificado_secuencia",
            "sec_ejec_ruc"),
        field_map={"secuencia_padre": "SECUENCIA2", "secuencia_anterior": "SECUENCIA_",
                   "monto_nacional": "MONTO_NACI", "monto_saldo": "MONTO_SALD",
                   "fuente_financ": "FUENTE_FIN", "mejor_fecha": "MEJOR_FECH",
                   "tipo_recurso": "TIPO_RECUR", "tipo_compromiso": "TIPO_COMPR",
                   "tipo_financiamiento": "TIPO_FINAN", "cod_doc_ref": "COD_DOC_RE",
                   "fecha_doc_ref": "FECHA_DOC_", "num_doc_ref": "NUM_DOC_RE",
                   "certificado": "CERTIFICAD", "certificado_secuencia": "CERTIFICA2",
                   "sec_ejec_ruc": "SEC_EJEC_R"},
        filters={"ANO_EJE": YEARS_TOKEN},
    ),
    IngestSpec(
        key="expediente_secuencia", source="expediente_secuencia", target="expediente_secuencia",
        columns=(
            "ano_eje", "sec_ejec", "expediente", "ciclo", "fase", "secuencia", "correlativo", "cod_doc",
            "num_doc", "fecha_doc", "moneda", "tipo_cambio", "monto", "monto_saldo", "monto_nacional",
            "monto_extranjero", "fecha_ing", "usuario_ing", "fecha_mod", "usuario_mod", "num_record",
            "serie_doc", "ano_proceso", "mes_proceso", "dia_proceso", "grupo", "edicion", "ano_cta_cte",
            "banco", "cta_cte", "fecha_autorizacion", "cod_mensa", "estado_ctb", "estado_ctb_anterior",
            "estado", "estado_anterior", "estado_envio", "archivo", "reg_multiple", "cta_bco_ejec",
            "flg_interfase", "ind_contabiliza", "tipo_cambio_ps", "sec_proceso", "cod_doc_b", "fecha_doc_b",
            "num_doc_b", "fecha_bd_oracle", "mes_afectacion_calendario", "secuencia_solicitud",
            "fecha_creacion_clt", "fecha_modificacion_clt", "usuario_creacion_clt",
            "usuario_modificacion_clt", "fecha_autorizacion_giro", "verifica_1"),
        field_map={"correlativo": "CORRELATIV", "tipo_cambio": "TIPO_CAMBI",
                   "monto_saldo": "MONTO_SALD", "monto_nacional": "MONTO_NACI",
                   "monto_extranjero": "MONTO_EXTR", "usuario_ing": "USUARIO_IN",
                   "usuario_mod": "USUARIO_MO", "ano_cta_cte": "ANO_CTA_CT",
                   "fecha_autorizacion": "FECHA_AUTO", "estado_ctb_anterior": "ESTADO_CT2",
                   "estado_anterior": "ESTADO_ANT", "reg_multiple": "REG_MULTIP",
                   "cta_bco_ejec": "CTA_BCO_EJ", "flg_interfase": "FLG_INTERF",
                   "ind_contabiliza": "IND_CONTAB", "tipo_cambio_ps": "TIPO_CAMB2",
                   "fecha_doc_b": "FECHA_DOC_", "fecha_bd_oracle": "FECHA_BD_O",
                   "mes_afectacion_calendario": "MES_AFECTA", "secuencia_solicitud": "SECUENCIA_",
                   "fecha_creacion_clt": "FECHA_CREA", "fecha_modificacion_clt": "FECHA_MODI",
                   "usuario_creacion_clt": "USUARIO_CR", "usuario_modificacion_clt": "USUARIO_M2",
                   "fecha_autorizacion_giro": "FECHA_AUT2"},
        filters={"ANO_EJE": YEARS_TOKEN},
    ),
    IngestSpec(
        key="expediente", source="expediente", target="expediente",
        columns=(
            "ano_eje", "sec_ejec", "expediente", "mes_eje", "cod_doc", "num_doc", "fecha_doc", "fecha_ing",
            "usuario_ing", "fecha_mod", "usuario_mod", "tipo_operacion", "sec_ejec2", "modalidad_compra",
            "clase_menor_cuantia", "sec_area", "flag_encargo", "expediente_encargante", "cod_mensa", "estado",
            "estado_envio", "archivo", "tipo_proceso", "id_proceso", "id_contrato", "sec_ejec_contrato",
            "fase_contractual", "procedencia", "expediente_financiamiento"),
        field_map={"usuario_ing": "USUARIO_IN", "usuario_mod": "USUARIO_MO",
                   "tipo_operacion": "TIPO_OPERA", "modalidad_compra": "MODALIDAD_",
                   "clase_menor_cuantia": "CLASE_MENO", "flag_encargo": "FLAG_ENCAR",
                   "expediente_encargante": "EXPEDIENT2", "estado_envio": "ESTADO_ENV",
                   "tipo_proceso": "TIPO_PROCE", "id_contrato": "ID_CONTRAT",
                   "sec_ejec_contrato": "SEC_EJEC_C", "fase_contractual": "FASE_CONTR",
                   "procedencia": "PROCEDENCI", "expediente_financiamiento": "EXPEDIENT3"},
        filters={"ANO_EJE": YEARS_TOKEN},
    ),
    IngestSpec(
        key="expediente_meta", source="expediente_meta", target="expediente_meta",
        columns=(
            "ano_eje", "sec_ejec", "expediente", "ciclo", "fase", "secuencia", "correlativo", "categ_gasto",
            "grupo_gasto", "modalidad_gasto", "elemento_gasto", "sec_func", "monto", "monto_saldo",
            "monto_nacional", "ind_proceso", "edicion", "estado", "estado_envio", "archivo",
            "id_clasificador", "sys_cod_clasif", "sys_id_clasificador"),
        field_map={"correlativo": "CORRELATIV", "categ_gasto": "CATEG_GAST",
                   "grupo_gasto": "GRUPO_GAST", "modalidad_gasto": "MODALIDAD_",
                   "elemento_gasto": "ELEMENTO_G", "monto_saldo": "MONTO_SALD",
                   "monto_nacional": "MONTO_NACI", "ind_proceso": "IND_PROCES",
                   "estado_envio": "ESTADO_ENV", "id_clasificador": "ID_CLASIFI"},
        filters={"ANO_EJE": YEARS_TOKEN},
    ),
)

SPEC_BY_KEY = {spec.key: spec for spec in SPECS}


def staging_schema(spec: IngestSpec, raw: T.StructType | None = None) -> T.StructType:
    """Columns of the staging table; ``raw`` is the extract's schema, needed where its types are taken over."""
    if spec.source_types:
        found = {f.name: f.dataType for f in raw.fields}
        return T.StructType([T.StructField(c, found.get(spec.source_field(c), T.StringType())) for c in spec.columns])
    return T.StructType([T.StructField(c, staging_type(c), True) for c in spec.columns])
