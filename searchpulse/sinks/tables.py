"""Table writes: append, per-run append, upsert, overwrite, registration, exports.

Tables are Parquet by default (the format is a parameter). Parquet has no
transaction log, so the writes here are built to be *restartable* instead of
atomic, and assume one writer per table:

* a run appends by overwriting its own ``run_id`` partition, so rerunning a
  run never appends twice;
* an upsert first writes the merged rows of the affected partitions to the
  table's staging folder, then overwrites just those partitions from it and
  removes the folder. An upsert that finds complete staging output of a stopped
  one publishes it before its own rows, so a stop between the two steps loses
  nothing and old staging never stands in for new data.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from urllib.parse import quote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from searchpulse.session import ensure_checkpoint_dir
from searchpulse.sources.tables import path_exists, remove_folder

log = logging.getLogger(__name__)


def _writer(df: DataFrame, fmt: str, mode: str, partition_by: Sequence[str] | None):
    w = df.write.format(fmt).mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    return w


def _rebalanced(df: DataFrame, partition_by: Sequence[str] | None) -> DataFrame:
    # Rebalance so each partition folder gets few files, while adaptive
    # execution still splits a hot partition across several tasks.
    if partition_by:
        return df.hint("rebalance", *partition_by)
    return df


def append_evolving(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    mode: str = "append",
    partition_by: Sequence[str] | None = None,
) -> None:
    """Append (or overwrite) ``df`` at ``path``; new columns are admitted.

    Parquet files with different column sets coexist; read the table with
    ``mergeSchema`` (see :func:`searchpulse.sources.tables.read_table`).
    """
    _writer(_rebalanced(df, partition_by), fmt, mode, partition_by).save(path)


def append_run(
    df: DataFrame,
    path: str,
    run_id: str,
    fmt: str = "parquet",
    run_column: str = "run_id",
) -> None:
    """Append one run's rows at most once: the rows land in partition ``run_id``, which is overwritten
    (not added to) when the run is repeated, also when the run now has no rows."""
    partition = f"{run_column}={quote(str(run_id), safe=' ')}"
    df.drop(run_column).write.format(fmt).mode("overwrite").save(f"{path.rstrip('/')}/{partition}")


def append_new_groups(spark: SparkSession, df: DataFrame, path: str, keys: Sequence[str]) -> None:
    """Append the rows of every group of ``keys`` that the table does not hold yet.

    NULL is a key value like any other. A group lands whole or not at all, so running again
    after a stop, or with more groups, leaves each group once."""
    if path_exists(spark, path):
        held = spark.read.schema(df.schema).parquet(path).select(*keys).distinct()
        df = df.join(held, _key_match(df, held, keys, null_safe=True), "left_anti")
    df.write.mode("append").parquet(path)


def overwrite_table(
    df: DataFrame, path: str, fmt: str = "parquet", partition_by: Sequence[str] | None = None
) -> None:
    """Replace both the data and the schema at ``path``."""
    _writer(_rebalanced(df, partition_by), fmt, "overwrite", partition_by).option(
        "overwriteSchema", "true"
    ).save(path)


def register_table(
    spark: SparkSession,
    name: str,
    path: str,
    schema: StructType,
    fmt: str = "parquet",
    namespace: str | None = None,
    namespace_location: str | None = None,
    partition_by: Sequence[str] | None = None,
) -> str:
    """Create the namespace if missing and expose ``path`` as table ``name``.

    The schema is given, so a table without rows can be registered too. An existing registration
    is replaced, which leaves its files alone; a table that owns its files, or a view, is refused. Partitions on disk are added to the
    catalog each time, those of later runs included. Returns the qualified name.
    """
    qualified = name
    if namespace:
        location = f" LOCATION '{namespace_location}'" if namespace_location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}`{location}")
        qualified = f"`{namespace}`.`{name}`"
    if spark.catalog.tableExists(qualified):
        kind = spark.catalog.getTable(qualified).tableType
        if kind != "EXTERNAL":
            raise ValueError(f"{qualified} exists as {kind}; replacing it would lose it")
        spark.sql(f"DROP TABLE {qualified}")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    parts = f" PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE {qualified} ({columns}) USING {fmt}{parts} LOCATION '{path}'")
    if partition_by:
        spark.catalog.recoverPartitions(qualified)
    return qualified


def _key_match(target: DataFrame, source: DataFrame, keys: Sequence[str], null_safe: bool):
    cond = None
    for k in keys:
        test = target[k].eqNullSafe(source[k]) if null_safe else (target[k] == source[k])
        cond = test if cond is None else (cond & test)
    return cond


def merge_rows(
    target: DataFrame, source: DataFrame, keys: Sequence[str], null_safe: bool = False
) -> DataFrame:
    """Rows after an upsert: target rows without a matching source key, plus all source rows.

    With ``null_safe=False`` keys compare with ``=``, so a NULL key never
    matches and its source row is inserted again. Columns that only one side has stay, NULL in
    the rows of the other.
    """
    t = target.alias("_t")
    s = source.select(*keys).alias("_s")
    kept = t.join(s, _key_match(t, s, keys, null_safe), "left_anti")
    return kept.unionByName(source, allowMissingColumns=True)


def _complete(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, path + "/_SUCCESS")


def _with_stored(spark: SparkSession, schema: StructType, paths: Sequence[str], fmt: str) -> StructType:
    """``schema`` and the columns that only the tables at ``paths`` have."""
    fields = list(schema.fields)
    for path in paths:
        try:
            stored = spark.read.format(fmt).option("mergeSchema", True).load(path).schema
        except AnalysisException as error:
            # A partitioned table without rows has no file to take a schema from.
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            continue
        known = {f.name for f in fields}
        fields += [f for f in stored.fields if f.name not in known]
    return StructType(fields)


def _publish(staged: DataFrame, path: str, fmt: str, partition_by: Sequence[str] | None) -> None:
    """Overwrite the table, or only the partitions that ``staged`` holds."""
    if not partition_by:
        overwrite_table(staged, path, fmt)
        return
    # Staged files hold one partition each, so they are copied as they lie.
    (
        staged.write.format(fmt)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .save(path)
    )


def _staging(path: str) -> str:
    return f"{path.rstrip('/')}__staging"


def _computed_once(spark: SparkSession, source: DataFrame, path: str) -> DataFrame:
    """``source``, stored in the shared folder if merging it into the table at ``path`` reads it several times.

    Rows for a new table are only read once."""
    if not path_exists(spark, path) and not _complete(spark, _staging(path)):
        return source
    ensure_checkpoint_dir(spark)
    return source.checkpoint(eager=True)


def _through_staging(
    spark: SparkSession, path: str, schema: StructType, partition_by: Sequence[str] | None, fmt: str,
    merge: Callable[[DataFrame | None], DataFrame],
) -> None:
    """Replace the table at ``path`` by ``merge(table)``, restartable at any point.

    The merged rows are staged first. If a stopped call left complete staging output,
    that is published before the merge reads the table. Columns that only the table has are kept."""
    staging = _staging(path)
    stored = [p for p, there in ((path, path_exists(spark, path)), (staging, _complete(spark, staging))) if there]
    schema = _with_stored(spark, schema, stored, fmt)
    read = lambda folder: spark.read.format(fmt).schema(schema).load(folder).select(*schema.fieldNames())
    if _complete(spark, staging):
        _publish(read(staging), path, fmt, partition_by)
    overwrite_table(merge(read(path) if path_exists(spark, path) else None), staging, fmt, partition_by)
    _publish(read(staging), path, fmt, partition_by)
    remove_folder(spark, staging)


def upsert(
    spark: SparkSession,
    source: DataFrame,
    path: str,
    keys: Sequence[str],
    null_safe: bool = False,
    partition_by: Sequence[str] | None = None,
    check_unique: bool = True,
    fmt: str = "parquet",
) -> None:
    """Upsert ``source`` into the table at ``path`` on ``keys``.

    On equal keys the whole row is replaced; other target rows stay. The table
    is created on first use. With ``partition_by`` (columns that are part of
    the key, such as ``date``) only partitions present in ``source`` are read
    and rewritten; the semi-join on the partition column lets the scan prune
    the others. The source is computed once; unless the table is new, it is read back from the shared folder.

    ``check_unique`` rejects a source holding a key twice (one extra job);
    pass ``False`` when the source is de-duplicated by construction.
    """
    if check_unique:
        ensure_checkpoint_dir(spark)
        source = source.checkpoint(eager=True)
        dupes = source.groupBy(*keys).count().filter(F.col("count") > 1).limit(1).count()
        if dupes:
            raise ValueError(f"upsert source holds duplicate keys on {list(keys)}")
    else:
        source = _computed_once(spark, source, path)

    def merge(target: DataFrame | None) -> DataFrame:
        if target is None:
            return source
        if partition_by:
            touched = source.select(*partition_by).distinct()
            target = target.join(touched, list(partition_by), "left_semi")
        return merge_rows(target, source, keys, null_safe)

    _through_staging(spark, path, source.schema, partition_by, fmt, merge)


def replace_rows(
    spark: SparkSession, gone: DataFrame, rows: DataFrame, path: str, keys: Sequence[str], fmt: str = "parquet"
) -> None:
    """Take the keys in ``gone`` out of the table at ``path`` and put ``rows`` in. NULL is a key value like any other.

    Restartable like an upsert, and repeating it changes nothing as long as ``gone`` holds the keys of ``rows``."""

    def merge(stored: DataFrame | None) -> DataFrame:
        if stored is None:
            return rows
        kept = stored.join(gone, _key_match(stored, gone, keys, null_safe=True), "left_anti")
        return kept.unionByName(rows, allowMissingColumns=True)

    _through_staging(spark, path, rows.schema, None, fmt, merge)


def export_csv(df: DataFrame, folder: str, label: str, stamp: str) -> str | None:
    """Write ``df`` as CSV with a header under ``{folder}/{label}_{stamp}``.

    Returns the output path, or ``None`` (and writes nothing) when ``df`` has
    no rows; the emptiness test reads one row at most.
    """
    if df.isEmpty():
        log.info("export_csv %s: no rows, nothing written", label)
        return None
    out = f"{folder.rstrip('/')}/{label}_{stamp}"
    df.write.mode("overwrite").option("header", True).csv(out)
    return out


def export_json(df: DataFrame, path: str) -> str:
    """Write ``df`` as JSON Lines, keeping NULL fields."""
    df.write.mode("overwrite").option("ignoreNullFields", False).json(path)
    return path


def merge_best(
    spark: SparkSession,
    batch: DataFrame,
    path: str,
    keys: Sequence[str],
    order: Sequence,
    partition_by: Sequence[str],
    fmt: str = "parquet",
) -> None:
    """Merge ``batch`` into the table at ``path`` keeping, per key, the best row
    by ``order`` among the stored row and the batch rows.

    Keeping the best row is idempotent and order-independent, so a batch
    replayed after a failure, or batches arriving out of order, leave the same
    table. Only the partitions ``batch`` touches are read and rewritten. The batch is
    computed once; reduce it to one row per key first where that is cheap.
    """
    batch = _computed_once(spark, batch, path)

    def merge(stored: DataFrame | None) -> DataFrame:
        rows = batch
        if stored is not None:
            touched = batch.select(*partition_by).distinct()
            rows = stored.join(touched, list(partition_by), "left_semi").unionByName(batch, allowMissingColumns=True)
        w = Window.partitionBy(*keys).orderBy(*order)
        return rows.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")

    _through_staging(spark, path, batch.schema, partition_by, fmt, merge)
