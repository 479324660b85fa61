"""Control-table schemas, layer column names and fixed values of the loading framework."""

from __future__ import annotations

import re

from pyspark.sql import types as T

# Declared columns of the load-spec table, in order.
TABLE_MTDT_DDL = (
    "id BIGINT, source_type STRING, source_system_name STRING, source_system_dtls STRING, "
    "source_table STRING, source_schema STRING, source_catalog STRING, source_file_type STRING, "
    "source_file_path STRING, source_file_name STRING, target_type STRING, target_system_name STRING, "
    "target_system_dtls STRING, target_table STRING, target_schema STRING, target_catalog STRING, "
    "export_file_type STRING, export_file_path STRING, export_file_name STRING, export_table_name STRING, "
    "export_schema STRING, export_catalog STRING, transformation_code STRING, usecase STRING, "
    "primary_key STRING, connection_key STRING, watermark_column STRING, job_id INT, active_flag BOOLEAN, "
    "load_type STRING, flow_type STRING, scd STRING, created_by STRING, src_delimiter STRING, "
    "trg_delimiter STRING, zip_details STRING, target_exclusions STRING"
)
JOB_MTDT_DDL = "job_description STRING, job_id INT, job_name STRING"
JOB_RUN_STATS_DDL = (
    "audit_id STRING, job_id STRING, layer STRING, run_id STRING, status STRING, start_ts TIMESTAMP, "
    "end_ts TIMESTAMP, triggered_by STRING, execution_env STRING"
)
OBJECT_RUN_STATS_DDL = (
    "audit_id STRING, job_id INT, mtdt_id INT, layer STRING, run_id STRING, source_object STRING, "
    "target_object STRING, load_type STRING, records_read BIGINT, records_written BIGINT, "
    "load_timestamp TIMESTAMP, status STRING"
)
ERROR_LOG_DDL = (
    "error_id STRING, job_id INT, job_run_id STRING, job_name STRING, error_message STRING, "
    "level STRING, layer STRING, error_timestamp TIMESTAMP"
)
GOLD_CONTROL_DDL = "table_name STRING, load_date TIMESTAMP, is_history BOOLEAN"
FILE_LOAD_LOG_DDL = (
    "load_timestamp TIMESTAMP, source_table STRING, target_table STRING, source_system STRING, "
    "load_type STRING, file_path STRING, file_size_bytes BIGINT, status STRING"
)


_TYPES = {
    "STRING": T.StringType(),
    "INT": T.IntegerType(),
    "BIGINT": T.LongType(),
    "BOOLEAN": T.BooleanType(),
    "TIMESTAMP": T.TimestampType(),
    "DATE": T.DateType(),
    "DOUBLE": T.DoubleType(),
}


def ddl_schema(ddl: str) -> T.StructType:
    """A ``StructType`` from a flat ``name TYPE, ...`` column list.

    Covers the scalar types used by the control tables and ``DECIMAL(p,s)``; built
    without a running session so schemas can be module constants.
    """
    fields = []
    for item in re.split(r",\s*(?![^()]*\))", ddl.strip()):
        name, kind = item.split(None, 1)
        kind = kind.strip().upper()
        m = re.fullmatch(r"DECIMAL\((\d+),\s*(\d+)\)", kind)
        dtype = T.DecimalType(int(m.group(1)), int(m.group(2))) if m else _TYPES[kind]
        fields.append(T.StructField(name, dtype, True))
    return T.StructType(fields)


TABLE_MTDT = ddl_schema(TABLE_MTDT_DDL)
JOB_MTDT = ddl_schema(JOB_MTDT_DDL)
JOB_RUN_STATS = ddl_schema(JOB_RUN_STATS_DDL)
OBJECT_RUN_STATS = ddl_schema(OBJECT_RUN_STATS_DDL)
ERROR_LOG = ddl_schema(ERROR_LOG_DDL)
GOLD_CONTROL = ddl_schema(GOLD_CONTROL_DDL)
FILE_LOAD_LOG = ddl_schema(FILE_LOAD_LOG_DDL)

# Columns added when a batch enters bronze, in order.
BRONZE_COLUMNS = ("composite_hash", "row_hash", "bz_add_stp", "bz_run_id")
# Bronze bookkeeping columns dropped when a batch enters silver.
BRONZE_DROP_FOR_SILVER = (
    "bz_start_stp",
    "bz_end_stp",
    "bz_add_stp",
    "bz_add_user_id",
    "bz_update_stp",
    "bz_update_user_id",
    "bz_source_id",
)
# Version columns added when a row enters silver, in order.
SILVER_COLUMNS = (
    "sv_start_stp",
    "sv_end_stp",
    "sv_add_stp",
    "sv_add_user_id",
    "sv_update_stp",
    "sv_update_user_id",
    "sv_delt_flg",
    "sv_curr_vrsn_flg",
)
HASH_COLUMNS = ("composite_hash", "row_hash")
# Columns added to rows read from landed files.
FILE_LINEAGE_COLUMNS = ("load_timestamp", "source_system", "source_file")

# End of an open validity interval.
OPEN_END = "9999-12-31 23:59:59"
# Watermark of a target that never loaded successfully.
NEVER_LOADED = "1900-01-01 00:00:00"

# Layer names, compared ignoring case.
BRONZE, SILVER, GOLD = "bronze", "silver", "gold"

# Landed account files: expected header and the delimiter of each source table.
LANDING_COLUMNS = (
    "acct_id",
    "site_cd",
    "acct_name",
    "tier",
    "balance",
    "status",
    "notes",
    "row_update_stp",
)
LANDING_DELIMITERS = {"shipment": ",", "return_note": "|", "price_list": "\t"}
LANDING_TYPES = (
    "acct_id BIGINT, site_cd STRING, acct_name STRING, tier STRING, balance DECIMAL(18,2), "
    "status STRING, notes STRING, row_update_stp TIMESTAMP"
)

# The account source: key and payload columns.
ACCOUNT_KEY = ("acct_id", "site_cd")
