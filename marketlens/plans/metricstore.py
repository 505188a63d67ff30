"""Stored trades and account metrics, kept up to date by exports.

Each export becomes one intake, a numbered folder below the store:

* ``mt4_trades`` and ``mt5_deals``: the rows that are new or have changed, with the login they had before
* ``metrics``: the metrics of the accounts these rows touch, written last

The newest intake of a ticket, deal or account counts.  Account metrics
depend on the account's own trades alone, so an intake recounts only the
accounts it touches.  An intake without complete metrics was stopped halfway;
it is never read, and the export can simply be taken in again.  Marks must
stay the same from one intake to the next, as they can change any account.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens import schemas
from marketlens.operators import bandpairs
from marketlens.operators import trades as tr
from marketlens.plans.surveillance import METRICS_SCHEMA, platform_metrics
from marketlens.sources import storage

TABLES = {"mt4_trades": (tr.PLATFORM_MT4, "ticket"), "mt5_deals": (tr.PLATFORM_MT5, "deal")}
ACCOUNT = ["platform", "login"]
METRICS = ["deals_1_minute", "paired_deals_30_sec"]
STORED_METRICS = T.StructType([T.StructField("platform", T.StringType()), *METRICS_SCHEMA.fields])


def intakes(spark: SparkSession, store: str) -> tuple[list[int], int]:
    """Numbers of the complete intakes, and the next free one."""
    done, n = [], 0
    while storage.path_exists(spark, f"{store}/intake={n}"):
        if storage.path_exists(spark, f"{store}/intake={n}/metrics/_SUCCESS"):
            done.append(n)
        n += 1
    return done, n


def _newest(spark: SparkSession, store: str, done: list[int], table: str, schema: T.StructType,
            keys: list[str]) -> DataFrame:
    """The latest version of each row of a stored table.

    The keys stay those that the rows are grouped by, so later steps can use that grouping.
    """
    parts = [spark.read.schema(schema).parquet(f"{store}/intake={n}/{table}").withColumn("intake", F.lit(n)) for n in done]
    if not parts:
        return spark.createDataFrame([], schema)
    rest = [c for c in schema.fieldNames() if c not in keys]
    rows = reduce(DataFrame.unionByName, parts).groupBy(*keys).agg(F.max_by(F.struct(*rest), "intake").alias("row"))
    return rows.select(*[c if c in keys else F.col(f"row.{c}") for c in schema.fieldNames()])


def _changed(spark: SparkSession, store: str, done: list[int], table: str, export: DataFrame) -> DataFrame:
    """Rows of an export that the store lacks or has otherwise; ``before`` holds the stored row's login, if any.

    Stored and exported rows meet in one grouping by key.
    """
    schema, key = schemas.ALL_TABLES[table], TABLES[table][1]
    rest = [c for c in schema.fieldNames() if c != key]
    parts = [spark.read.schema(schema).parquet(f"{store}/intake={n}/{table}").withColumn("stored", F.lit(n)) for n in done]
    rows = reduce(DataFrame.unionByName, parts, export.select(*schema.fieldNames()).withColumn("stored", F.lit(None).cast("int")))
    old, new = F.col("old"), F.col("new")
    return rows.groupBy(key).agg(
        F.max_by(F.struct(*rest), "stored").alias("old"),
        F.max(F.when(F.col("stored").isNull(), F.struct(*rest))).alias("new"),
    ).where(new.isNotNull() & ~new.eqNullSafe(old)).select(
        *[c if c == key else F.col(f"new.{c}") for c in schema.fieldNames()],
        F.when(old.isNotNull(), F.struct("old.login")).alias("before"))


def stored_trades(spark: SparkSession, store: str, table: str, done: list[int] | None = None) -> DataFrame:
    """The stored ``mt4_trades`` or ``mt5_deals``, one row per ticket or deal."""
    done = intakes(spark, store)[0] if done is None else done
    return _newest(spark, store, done, table, schemas.ALL_TABLES[table], [TABLES[table][1]])


def stored_metrics(spark: SparkSession, store: str, done: list[int] | None = None) -> DataFrame:
    """The stored metrics: platform, login, deals_1_minute, paired_deals_30_sec."""
    done = intakes(spark, store)[0] if done is None else done
    return _newest(spark, store, done, "metrics", STORED_METRICS, ACCOUNT).where(F.col(METRICS[0]).isNotNull())


def take_in(spark: SparkSession, store: str, mt4_trades: DataFrame, mt4_marks: DataFrame, mt5_deals: DataFrame,
            mt5_marks: DataFrame) -> DataFrame:
    """Merges an export into the store and returns the accounts whose metrics it changes.

    Columns: platform, login and the old and new value of each metric, 0
    where an account has none.  Rows that the store has already are no
    change, so the same export again reports nothing.  Trades that an export
    lacks stay stored.  Repeated rows count once.
    """
    done, n = intakes(spark, store)
    here, touched = f"{store}/intake={n}", []
    exports = {"mt4_trades": mt4_trades, "mt5_deals": mt5_deals}
    for table, (platform, _) in TABLES.items():
        changed = _changed(spark, store, done, table, exports[table])
        changed.write.parquet(f"{here}/{table}")
        new = spark.read.schema(changed.schema).parquet(f"{here}/{table}")
        both = new.select("login").unionByName(new.where(F.col("before").isNotNull()).select("before.login"))
        touched.append(both.distinct().select(F.lit(platform).alias("platform"), "login"))
    touched[0].unionByName(touched[1]).write.parquet(f"{here}/accounts")
    accounts = spark.read.parquet(f"{here}/accounts")

    def of_touched(table: str) -> DataFrame:
        rows = stored_trades(spark, store, table, [*done, n])
        wanted = accounts.where(F.col("platform") == TABLES[table][0]).select(F.col("login").alias("account"))
        return rows.join(wanted, rows["login"].eqNullSafe(wanted["account"]), "left_semi")

    tasks = max(bandpairs.tasks_for(*[spark.read.parquet(f"{store}/intake={m}/{table}") for m in [*done, n]])
                for table in TABLES)
    fresh = platform_metrics(of_touched("mt4_trades"), mt4_marks, of_touched("mt5_deals"), mt5_marks, False, tasks)
    _beside(accounts, fresh, METRICS).write.parquet(f"{here}/metrics")
    new = spark.read.schema(STORED_METRICS).parquet(f"{here}/metrics")
    old = stored_metrics(spark, store, done).withColumnsRenamed({m: f"old_{m}" for m in METRICS})
    changes = _beside(new.withColumnsRenamed({m: f"new_{m}" for m in METRICS}), old, [f"old_{m}" for m in METRICS])
    columns = [f"{age}_{m}" for m in METRICS for age in ("old", "new")]
    return changes.fillna(0, columns).where(" or ".join(f"old_{m} <> new_{m}" for m in METRICS)).select(*ACCOUNT, *columns)


def _beside(left: DataFrame, right: DataFrame, columns: list[str]) -> DataFrame:
    """``left`` with columns of the same account's row in ``right``; a null login is an account too."""
    a, b = left.alias("a"), right.alias("b")
    same = [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in ACCOUNT]
    return a.join(b, same, "left").select("a.*", *[F.col(f"b.{c}") for c in columns])
