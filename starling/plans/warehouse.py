"""The warehouse load: land the raw feeds, clean and historise them (silver), and
publish the star schema and its reports (gold), in dependency order with one ``as_of``.

Tables live in the session's catalog (see :mod:`starling.sources.tables`). Each step merges
its rows into the stored table and rewrites only the partitions that gain, lose or change a
row. A load that stops half way is finished by running it again, and a second identical load
changes no row: merges skip equal hashes, the calendar only inserts missing days, and new
surrogate keys are only given to new members.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.functions.parsing import parse_time
from starling.operators.cleanse import ts_lit
from starling.operators.merge import changed_rows, dimension_changes, keyed
from starling.operators.profiling import row_counts
from starling.plans import gold, silver
from starling.plans.reports import DAILY_SALES, REVENUE_BY_STATE
from starling.plans.schemas import MERGE_KEYS, PARTITION_BY, table_schema
from starling.sources.raw import FEEDS, conform_raw
from starling.sources.tables import Tables

SILVER_TABLES = ["orders_clean", "order_items_clean", "products_clean", "dim_customer_scd"]
GOLD_TABLES = ["dim_tempo", "dim_produto", "dim_cliente", "dim_cliente_scd", "fact_vendas",
               "fact_vendas_current"]
BUCKETS = 16
LOG = "load_log"
LOG_COLUMNS = ["as_of", "table_name", "row_count", "rows_added", "rows_removed"]
# The time column that says when a row of a feed came to be.
FEED_TIMES = {"raw_products": "last_update", "raw_customers": "last_update_date", "raw_orders": "order_date",
              "raw_order_items": "updated_at"}


def run_concurrently(*steps) -> None:
    """Run independent steps as concurrent Spark jobs (one driver thread each) and
    re-raise the first failure. Steps must write different tables."""
    if len(steps) == 1:
        steps[0]()
        return
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        for future in [pool.submit(step) for step in steps]:
            future.result()


def feeds_at(feeds: dict[str, DataFrame], instant: dt.datetime) -> dict[str, DataFrame]:
    """The feeds as they stood at ``instant``: rows whose own time parses and precedes it."""
    return {name: df.where(parse_time(FEED_TIMES[name]) < ts_lit(instant)) for name, df in feeds.items()}


@dataclass
class Lookbacks:
    """Days of history each incremental step looks at; ``None`` loads everything."""
    orders: int | None = silver.ORDERS_LOOKBACK_DAYS
    items: int | None = silver.ORDERS_LOOKBACK_DAYS
    customers: int | None = silver.CUSTOMERS_LOOKBACK_DAYS
    facts: int | None = silver.ORDERS_LOOKBACK_DAYS

    @classmethod
    def none(cls) -> "Lookbacks":
        return cls(None, None, None, None)


@dataclass
class Warehouse:
    """A warehouse under ``root``. Tables without a date are spread over ``buckets`` partitions:
    more of them make a small change cheaper and a first load slower."""
    spark: SparkSession
    root: str
    buckets: int = BUCKETS
    stored: Tables = field(init=False)

    def __post_init__(self):
        self.stored = Tables(self.spark, self.root)

    def table(self, table: str) -> DataFrame | None:
        """Current contents, None if the table was never made."""
        rows = self.stored.read(table)
        return rows.select(table_schema(table).names) if rows is not None and table in PARTITION_BY else rows

    def target(self, table: str) -> DataFrame | None:
        """Current contents as a merge target: None when the table is missing or empty,
        so merging into it takes the first-load path."""
        return self.table(table) if self.stored.exists(table) and self.stored.partitions(table) else None

    def tables(self) -> list[str]:
        return [t for t in FEEDS + SILVER_TABLES + GOLD_TABLES if self.stored.exists(t)]

    def create(self, table: str) -> None:
        """Create a silver or gold table, empty and typed, if there is none."""
        column, value = PARTITION_BY[table]
        schema = table_schema(table)
        if column not in schema.names:
            schema.add(column, "date" if value.startswith("to_date") else "integer")
        self.stored.create(table, schema, column)

    def put(self, table: str, rows: DataFrame, keys: list[str] | None = None,
            derived: dict[str, Column] | None = None) -> bool:
        """Put rows in place of all stored ones with their keys; returns whether anything changed."""
        column, value = PARTITION_BY[table]
        self.create(table)
        rows = rows.withColumn(column, F.expr(value.format(buckets=self.buckets)))
        return self.stored.merge(table, rows, keys or MERGE_KEYS[table], derived)

    def upsert(self, table: str, rows: DataFrame, derived: dict[str, Column] | None = None) -> bool:
        """Merge rows by key and hash: new keys come in, changed ones replace what is stored.

        ``derived`` gives columns that follow from others of their row. They are computed after
        rows are shuffled, not sent along."""
        keys, target, derived = MERGE_KEYS[table], self.target(table), derived or {}
        rows = rows.select([c for c in table_schema(table).names if c not in derived])
        if target is not None:
            rows = changed_rows(keyed(target, keys), keyed(rows, keys), [f"_key{i}" for i in range(len(keys))],
                                derived=derived).select(rows.columns)
        return self.put(table, rows, derived=derived)

    # -- steps ----------------------------------------------------------------
    def land(self, feeds: dict[str, DataFrame]) -> None:
        """Store each feed under its declared all-text schema, replacing the last load."""
        run_concurrently(*[(lambda n=name: self.stored.replace(n, conform_raw(feeds[n], n))) for name in FEEDS])

    # silver steps: each merges one feed into its table
    def load_orders(self, raw: DataFrame, as_of, days: int | None) -> None:
        self.upsert("orders_clean", silver.stage_orders(raw, as_of, days), {"row_hash": silver.orders_hash()})

    def load_items(self, raw: DataFrame, as_of, days: int | None) -> None:
        self.upsert("order_items_clean", silver.stage_order_items(raw, as_of, days), {"row_hash": silver.items_hash()})

    def load_products(self, raw: DataFrame) -> None:
        self.upsert("products_clean", silver.stage_products(raw))

    def load_customers(self, raw: DataFrame, as_of, days: int | None) -> None:
        """Close and open customer versions. Missing hashes are filled first, so that none hides a change."""
        history = self.target("dim_customer_scd")
        if history is not None:
            unhashed = history.where("row_hash IS NULL")
            if not unhashed.isEmpty():
                self.put("dim_customer_scd", silver.backfill_customer_hashes(unhashed))
                history = self.target("dim_customer_scd")
        self.put("dim_customer_scd", silver.dim_customer_scd(raw, history, as_of, days))

    def load_silver(self, as_of, lookbacks: Lookbacks, feeds: dict[str, DataFrame] | None = None) -> None:
        raw = feeds or {n: self.table(n) for n in FEEDS}
        run_concurrently(
            lambda: self.load_orders(raw["raw_orders"], as_of, lookbacks.orders),
            lambda: self.load_items(raw["raw_order_items"], as_of, lookbacks.items),
            lambda: self.load_products(raw["raw_products"]),
            lambda: self.load_customers(raw["raw_customers"], as_of, lookbacks.customers))

    # gold steps
    def load_calendar(self) -> None:
        """Insert the days the calendar lacks; stored days never change."""
        days, known = gold.dim_tempo(self.table("orders_clean")), self.target("dim_tempo")
        self.put("dim_tempo", days if known is None else days.join(known.select("tempo_sk"), "tempo_sk", "left_anti"))

    def load_product_dim(self) -> None:
        self.put("dim_produto", dimension_changes(self.target("dim_produto"), gold.produto_rows(self.table("products_clean")),
                                                  ["nk_product_id"], "product_sk"))

    def load_customer_dims(self) -> None:
        history = self.table("dim_customer_scd")
        run_concurrently(lambda: self.upsert("dim_cliente", gold.dim_cliente(history)),
                         lambda: self.upsert("dim_cliente_scd", gold.dim_cliente_scd(history)))

    def load_dimensions(self) -> None:
        """Calendar, product and customer dimensions (independent of each other)."""
        run_concurrently(self.load_calendar, self.load_product_dim, self.load_customer_dims)

    def load_fact(self, as_of, days: int | None, bounds: str = "half_open") -> None:
        """Sales fact with the customer version valid on the order date."""
        self.upsert("fact_vendas", gold.fact_stage(
            self.table("order_items_clean"), self.table("orders_clean"), self.table("dim_tempo"),
            self.table("dim_produto"), self.table("dim_cliente_scd"), as_of, days, bounds), gold.fact_derived())

    def load_fact_current(self, as_of, days: int | None) -> None:
        """Sales fact pointing at the current customer snapshot."""
        self.upsert("fact_vendas_current", gold.fact_current_stage(
            self.table("order_items_clean"), self.table("orders_clean"), self.table("dim_tempo"),
            self.table("dim_produto"), self.table("dim_cliente"), as_of, days), gold.fact_derived())

    def load_facts(self, as_of, days: int | None) -> None:
        run_concurrently(lambda: self.load_fact(as_of, days), lambda: self.load_fact_current(as_of, days))

    def load_gold(self, as_of, lookbacks: Lookbacks) -> None:
        self.load_dimensions()
        self.load_facts(as_of, lookbacks.facts)

    def publish_views(self) -> None:
        """Define the two reports as views of the catalog. They read the tables by name, so they
        follow later loads and serve every session."""
        names = {"fact": "fact_vendas", "calendar": "dim_tempo", "customers": "dim_cliente"}
        names = {role: self.stored.name(table) for role, table in names.items()}
        for view, query in (("vw_vendas_diarias", DAILY_SALES), ("vw_receita_por_estado", REVENUE_BY_STATE)):
            self.spark.sql(f"CREATE OR REPLACE VIEW {self.stored.name(view)} AS {query.format(**names)}")

    # -- whole loads ----------------------------------------------------------
    def refresh(self, feeds: dict[str, DataFrame], as_of=silver.AS_OF,
                lookbacks: Lookbacks | None = None, stop_after: str | None = None,
                publish: bool = True) -> DataFrame:
        """One incremental load. ``stop_after='bronze'`` or ``'silver'`` ends the run
        after that layer (the next full run picks up from the stored tables). ``publish``
        defines the report views; once defined they follow every load."""
        lookbacks = lookbacks or Lookbacks()
        self.ensure_tables()
        self.land(feeds)
        if stop_after != "bronze":
            self.load_silver(as_of, lookbacks)
            if stop_after != "silver":
                self.load_gold(as_of, lookbacks)
                if publish:
                    self.publish_views()
        return self.row_counts()

    def ensure_tables(self) -> None:
        """Create every silver and gold table as an empty typed table if absent."""
        for t in SILVER_TABLES + GOLD_TABLES:
            self.create(t)

    def drop_tables(self) -> None:
        """Drop every silver and gold table."""
        for t in SILVER_TABLES + GOLD_TABLES:
            self.stored.drop(t)

    def rebuild(self, feeds: dict[str, DataFrame], as_of=silver.AS_OF) -> DataFrame:
        """Explicit rebuild: drop every silver and gold table, recreate them empty and
        typed, and reload the whole history with every lookback disabled."""
        self.drop_tables()
        return self.refresh(feeds, as_of, Lookbacks.none())

    def row_counts(self) -> DataFrame:
        return row_counts({t: self.table(t) for t in self.tables()})

    # -- load log --------------------------------------------------------------
    def log_load(self, as_of: dt.datetime, load: str) -> bool:
        """Append what changed in each table since the last logged load; nothing if ``load`` is
        logged already.

        Each entry keeps the folders its table had. Only folders that came or went since are
        compared, whole rows with repeats, so a load that stopped and ran again is logged whole."""
        last = {}
        if self.stored.exists(LOG):
            newest = self.stored.read(LOG).groupBy("table_name").agg(F.max_by("folders", "logged_at"))
            last = {r[0]: r[1] for r in newest.collect()}  # one row for each table
        entries = []
        for table in SILVER_TABLES + GOLD_TABLES:
            entries.append(self.stored.moves(table, last.get(table, [])).select(
                F.lit(table).alias("table_name"), "rows_added", "rows_removed",
                F.lit(self.stored.folders(table)).cast("array<string>").alias("folders")))
        counts = row_counts({t: self.table(t) for t in SILVER_TABLES + GOLD_TABLES})
        rows = reduce(DataFrame.union, entries).join(counts, "table_name").select(
            ts_lit(as_of).alias("as_of"), *LOG_COLUMNS[1:], "folders", F.current_timestamp().alias("logged_at"))
        return self.stored.append(LOG, rows, load)

    def load_log(self) -> DataFrame:
        """Every logged load: rows of each table after it, and rows it added and removed."""
        return self.stored.read(LOG).select(LOG_COLUMNS)
