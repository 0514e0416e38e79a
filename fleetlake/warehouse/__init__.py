"""SQL warehouse over the lake: tables, partitions and views in Spark's catalog."""

from fleetlake.warehouse.catalog import (
    create_partition_date_view, ctas, declare_partitioned_table, drop_table, quote, repair_table,
    replace_partition, run_sql, table_exists,
)

__all__ = [
    "create_partition_date_view", "ctas", "declare_partitioned_table", "drop_table", "quote",
    "repair_table", "replace_partition", "run_sql", "table_exists",
]
