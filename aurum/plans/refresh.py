"""The yearly run: land the price, build silver tables and history, restate in gold, publish.

Every step writes its outputs under one run folder and later steps read those outputs,
which keeps each step's plan short and lets a stopped run resume: a step whose outputs
all carry Spark's ``_SUCCESS`` marker is kept, the rest are written again in full.
"""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from aurum.operators import gold, history, prices, quality, records
from aurum.operators.dims import in_scope_areas
from aurum.plans import feeds, published, snapshots
from aurum.plans.snapshots import DEFAULT_YEAR
from aurum.session import work_folder
from aurum.sinks import writers
from aurum.sinks.publication import Publication, quoted
from aurum.sources import paths
from aurum.sources.landing import land_feeds, request_report
from aurum.sources.spot import parse_quotes
from aurum.sources.tables import Inputs

STEPS = ("prices", "landing", "records", "quarantine", "indicator_silver", "wage_silver", "history", "published", "per_area")
# Steps grouped by what they read: each phase only reads the landed tables and the outputs
# of earlier phases.
PHASES = (
    ("prices", "landing", "quarantine"),
    ("records",),
    ("indicator_silver", "wage_silver", "history"),
    ("published", "per_area"),
)


class RunMismatchError(ValueError):
    """The run folder holds outputs of another year or of other inputs."""


class Run:
    """One yearly run writing under ``out_dir``.

    ``previous`` is the folder of an earlier run, whose history, prices and page records this one goes
    on from. The folder keeps what it was made for, and a run for anything else is refused.
    """

    def __init__(
        self, spark: SparkSession, base_dir: str, out_dir: str, year: int, feed: dict | None = None, previous: str | None = None
    ):
        self.spark, self.base_dir, self.out, self.year = spark, base_dir, out_dir.rstrip("/"), year
        self.feed, self.previous = feed, previous and previous.rstrip("/")
        before = {"history_rows": spark.read.parquet(f"{self.previous}/history")} if previous else {}
        self.inp = Inputs(spark, base_dir, **before)
        self.report: list[tuple[str, str, int | None, str]] = []

    def path(self, name: str) -> str:
        return f"{self.out}/{name}"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def complete(self, name: str) -> bool:
        return paths.is_complete(self.spark, self.path(name))

    def write(self, step: str, tables: dict[str, DataFrame]) -> list[tuple]:
        """Write the outputs that are not complete yet; returns this step's report entries."""
        todo = {n: df for n, df in tables.items() if not self.complete(n)}
        entries = [(step, o.output, o.rows, "written") for o in writers.write_parquet_tables(todo, self.out)] if todo else []
        entries += [(step, n, self.read(n).count(), "kept") for n in tables if n not in todo]
        self.report.extend(entries)
        return entries

    def claim(self) -> None:
        """Note what the run folder is for, or fail when it was made for something else."""
        feed = json.dumps(self.feed and {key: self.feed[key] for key in ("transport", "base", "requests")})
        made_for = (self.year, self.base_dir.rstrip("/"), self.previous or "", feed)
        if self.complete("made_for"):
            found = tuple(self.read("made_for").first())
            if found != made_for:
                raise RunMismatchError(f"{self.out} was made for {found}, not {made_for}; take another folder")
            return
        schema = "year int, base_dir string, previous string, feed string"
        self.spark.createDataFrame([made_for], schema).write.mode("overwrite").parquet(self.path("made_for"))

    # What the steps read ----------------------------------------------------------------
    def price_table(self) -> DataFrame:
        """Prices of the previous run and the price table, with the first valid quote of further years."""
        if self.complete("prices"):
            return self.read("prices")
        table = prices.yearly_prices(self.inp.gold_prices()).select("year", "usd_per_troy_ounce", "usd_per_kg")
        if self.previous:
            kept = self.spark.read.parquet(f"{self.previous}/prices").select(*table.columns)
            table = kept.unionByName(table.join(kept.select("year"), "year", "left_anti"))
        return feeds.append_quotes(table, feeds.quote_candidates(parse_quotes(self.inp.spot_quotes())))

    def pages(self) -> DataFrame:
        """The pages landed before, with this run's added; the latest fetch of each page counts."""
        before = self.inp.indicator_pages()
        if self.complete("landed/indicator_pages"):
            return before.unionByName(self.read("landed/indicator_pages").select(*before.columns))
        return before

    def page_records(self) -> DataFrame:
        if self.complete("records/page_records"):
            return self.read("records/page_records")
        new = feeds.page_landings(self.pages())
        return new.unionByName(self.spark.read.parquet(f"{self.previous}/records/page_records")).distinct() if self.previous else new

    def merged(self) -> Inputs:
        """The landed tables with the records of all pages among the indicator records.

        Once the current values are written they stand in for the records they were found in.
        """
        if self.complete("records/indicator_values"):
            current = self.read("records/indicator_values").withColumn("from_page", F.col("origin") == "page")
            return Inputs(self.spark, self.inp, indicator_values=records.as_landed(current))
        return Inputs(self.spark, self.inp, indicator_values=feeds.with_page_landings(self.inp.indicator_values(), self.page_records()))

    # Steps ---------------------------------------------------------------------------
    def prices(self) -> None:
        """Write the price table; quotes without a usable price are counted and reported."""
        if self.write("prices", {"prices": self.price_table()})[0][3] == "written":
            rejected = parse_quotes(self.inp.spot_quotes()).where(F.col("status") != "ok").count()
            self.report.append(("prices", "quotes without a price", rejected, "warning"))

    def landing(self) -> None:
        """Land every page of the configured feeds and report requests that lack some; skipped without a feed."""
        if not self.feed:
            return
        landed = land_feeds(
            self.spark, self.feed["requests"], self.feed["transport"], self.feed["base"],
            self.feed.get("headers"), **self.feed.get("options", {}),
        ).withColumn("page_id", F.monotonically_increasing_id())
        if self.write("landing", {"landed/indicator_pages": landed})[0][3] == "written":
            received = request_report(self.read("landed/indicator_pages")).where("complete")
            self.report.append(("landing", "requests not fully received", len(set(self.feed["requests"])) - received.count(), "warning"))

    def records(self) -> None:
        """Write the records of all pages, then the current value of every key they and the landed ones give."""
        self.write("records", {"records/page_records": self.page_records()})
        current = records.current_with_rates(self.merged().indicator_values())
        origin = F.when(F.col("from_page"), "page").otherwise("landed").alias("origin")
        self.write("records", {"records/indicator_values": current.select("*", origin).drop("from_page")})

    def quarantine(self) -> None:
        lines = feeds.wage_lines_quarantine(self.spark, self.inp)
        self.write("quarantine", {"quarantine/wage_lines": lines.where(F.col("reason").isNotNull())})

    def indicator_silver(self) -> None:
        silver = snapshots.indicator_silver(self.spark, self.merged(), self.year)
        self.write(
            "indicator_silver",
            {f"silver/{stem}": silver.where(F.col("indicator") == code).drop("indicator")
             for code, stem in published.INDICATOR_TABLES.items()},
        )

    def wage_silver(self) -> None:
        silver = snapshots.wage_silver(self.spark, self.merged(), self.year)
        self.write(
            "wage_silver",
            {f"silver/{stem}": silver.where(F.col("dataset") == code).drop("dataset")
             for code, stem in published.WAGE_TABLES.items()},
        )

    def history(self) -> None:
        """Merge the year into the history; rows lacking a metric are kept, counted and reported."""
        inputs = self.merged()
        register_panel_view(self.spark, inputs, self.year)
        # The warn-only rule is counted while the table is written, without a second pass.
        rule = Observation("all_data_exist")
        merged = published.merged_history(self.spark, inputs, self.year)
        merged = merged.observe(rule, F.count_if(~history.all_metrics_present()).alias("failed"))
        if self.write("history", {"history": merged})[0][3] == "written":
            self.report.append(("history", "rows failing all_data_exist", rule.get["failed"], "warning"))

    def published(self) -> None:
        p = self.read("prices")
        tables = {
            f"gold/{stem}": gold.indicator_in_gold(self.read(f"silver/{stem}"), p, self.year, stem)
            for stem in published.INDICATOR_TABLES.values()
        }
        scope = in_scope_areas(self.inp.areas())
        for stem in published.WAGE_TABLES.values():
            tables[f"gold/{stem}"] = gold.wage_in_gold(self.read(f"silver/{stem}"), scope, p, self.year, stem)
        self.write("published", tables)

    def per_area(self) -> None:
        """One output per area; the list of outputs is written last and tells that all are there."""
        name, status = "gold/per_area_outputs", "kept"
        if not self.complete(name):
            restated = gold.history_in_gold(self.read("history"), self.read("prices"))
            writers.fan_out(restated, "country_name", self.path("gold/per_area")).write.mode("overwrite").parquet(self.path(name))
            status = "written"
        self.report.append(("per_area", "gold/per_area", self.read(name).agg(F.sum("rows")).first()[0], status))

    def run(self, steps=STEPS) -> DataFrame:
        """Run the steps phase by phase; the steps of one phase are independent and run at once.

        Nothing is written when the year or the year before has no gold price.
        """
        gold.require_prices(self.price_table(), [self.year, self.year - 1])
        self.claim()
        for phase in PHASES:
            todo = [s for s in phase if s in steps]
            if not todo:
                continue
            with ThreadPoolExecutor(max_workers=len(todo)) as pool:
                futures = [pool.submit(getattr(self, s)) for s in todo]
            errors = [f.exception() for f in futures if f.exception() is not None]
            if errors:
                raise errors[0]
        order = {s: i for i, s in enumerate(STEPS)}
        rows = sorted(self.report, key=lambda r: (order[r[0]], r[1]))
        return self.spark.createDataFrame(rows, "step string, output string, rows bigint, status string")


def register_panel_view(
    spark: SparkSession, base_dir: str, year: int = DEFAULT_YEAR, name: str = "all_countries_metrics_view"
) -> DataFrame:
    """Name year Y's economic panel as a temporary view for SQL users; returns the panel."""
    panel = snapshots.economic_panel(spark, base_dir, year)
    panel.createOrReplaceTempView(name)
    return panel


def yearly_refresh(
    spark: SparkSession,
    base_dir: str,
    year: int = DEFAULT_YEAR,
    out_dir: str | None = None,
    steps=STEPS,
    feed: dict | None = None,
    previous: str | None = None,
) -> DataFrame:
    """Run the whole yearly job (or the given steps) and report every output written or kept.

    ``feed`` (transport, base, requests and optional options) makes the run land the feed's
    pages first and merge their records; without it the run starts from the landed tables.
    ``previous`` names the folder of the run to go on from.
    """
    return Run(spark, base_dir, out_dir or work_folder(spark, "yearly-run"), year, feed, previous).run(steps)


def refresh_with_fetched_records(spark: SparkSession, base_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """The yearly run's five published tables in one: the year's amounts in dollars and gold, and the change in gold."""
    out = work_folder(spark, "yearly-run")
    yearly_refresh(spark, base_dir, year, out, steps=STEPS[: STEPS.index("published") + 1])

    def table(stem: str) -> DataFrame:
        rows = spark.read.parquet(f"{out}/gold/{stem}")
        dollars = f"{stem}_dollars" if stem in published.WAGE_TABLES.values() else f"latest_{stem}_dollars"
        return rows.select(
            F.lit(stem).alias("metric"), "country_iso3_code", "country_region", F.col(dollars).alias("dollars"),
            F.col(f"{stem}_gold").alias("gold_kg"), F.col(rows.columns[-1]).alias("change_in_gold_pct"),
        )

    stems = [*published.WAGE_TABLES.values(), *published.INDICATOR_TABLES.values()]
    return reduce(DataFrame.unionByName, map(table, stems))


def yearly_refresh_resume(spark: SparkSession, base_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """A run stopped after building history, then resumed: earlier outputs are kept, the rest written."""
    out = work_folder(spark, "yearly-run")
    yearly_refresh(spark, base_dir, year, out, steps=STEPS[: STEPS.index("history") + 1])
    return yearly_refresh(spark, base_dir, year, out)


def per_area_table_fanout(spark: SparkSession, base_dir: str, year: int = DEFAULT_YEAR, out_dir: str | None = None) -> DataFrame:
    """Write the gold-restated history as one output per area; report rows per output."""
    restated = work_folder(spark, "restated-history")
    published.country_history_in_gold(spark, base_dir, year).write.parquet(restated)
    return writers.fan_out(spark.read.parquet(restated), "country_name", out_dir or work_folder(spark, "per-area"))


SNAPSHOT_TABLES = {
    "gdp_ppp": published.gdp_ppp_in_gold,
    "gdp_ppp_per_capita": published.gdp_per_capita_in_gold,
    "current_account_balance": published.current_account_in_gold,
    "minimum_wage": published.minimum_wage_in_gold,
    "average_wage": published.average_wage_in_gold,
}
HISTORY_TABLE = "country_history_data"


def _database(url: str | None, folder: str, properties: dict | None) -> tuple[str, dict]:
    url = url or f"jdbc:derby:{folder}/db;create=true"
    driver = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"} if url.startswith("jdbc:derby:") else {}
    return url, driver | (properties or {})


def history_tables(spark: SparkSession, base_dir: str, year: int, folder: str) -> dict[str, DataFrame]:
    """The restated history, written to `folder` first, and the part of each published area."""
    published.country_history_in_gold(spark, base_dir, year).write.parquet(f"{folder}/history")
    restated = spark.read.parquet(f"{folder}/history")
    # The names of published areas: a few hundred at most.
    scope = in_scope_areas(Inputs(spark, base_dir).areas()).select(F.col("area_code").alias("country_iso3_code"))
    own = restated.join(F.broadcast(scope), "country_iso3_code", "left_semi")
    names = sorted(row["country_name"] for row in own.where("country_name is not null").select("country_name").distinct().collect())
    return {HISTORY_TABLE: restated, **{f"{name}_data": own.where(F.col("country_name") == name) for name in names}}


def database_tables(spark: SparkSession, base_dir: str, year: int, folder: str) -> dict[str, DataFrame]:
    """All tables that a year's publication puts in the database, by name."""
    return {name: job(spark, base_dir, year) for name, job in SNAPSHOT_TABLES.items()} | history_tables(spark, base_dir, year, folder)


def publish_atomically(
    spark: SparkSession, base_dir: str, year: int = DEFAULT_YEAR, url: str | None = None, properties=None
) -> DataFrame:
    """Publish all result tables as one set and report the rows of each; readers see the old set until all are there."""
    folder = work_folder(spark, "publish")
    publication = Publication(spark, *_database(url, folder, properties))
    return writers.outcomes_frame(spark, publication.replace(database_tables(spark, base_dir, year, folder)))


def publish(spark: SparkSession, base_dir: str, year: int, folder: str, url: str, properties: dict) -> list[writers.Outcome]:
    """Overwrite the five snapshot tables, the whole history and one history table per published area.

    The restated history is first written to `folder`, so that every table reads files. Every table is
    attempted, the snapshots also when the history fails; the call raises afterwards if any failed.
    """
    failures, outcomes = {}, []

    def attempt(tables: dict[str, DataFrame]) -> None:
        try:
            outcomes.extend(writers.write_jdbc_tables({quoted(name): df for name, df in tables.items()}, url, properties))
        except writers.PublishError as error:
            failures.update(error.failures)

    for name, job in SNAPSHOT_TABLES.items():
        try:
            table = job(spark, base_dir, year)
        except Exception as error:
            failures[name] = f"{type(error).__name__}: {error}"
        else:
            attempt({name: table})
    try:
        histories = history_tables(spark, base_dir, year, folder)
    except Exception as error:
        failures[HISTORY_TABLE] = f"{type(error).__name__}: {error}"
    else:
        attempt(histories)
    if failures:
        raise writers.PublishError(failures)
    return outcomes


def publish_to_database(
    spark: SparkSession, base_dir: str, year: int = DEFAULT_YEAR, url: str | None = None, properties=None
) -> DataFrame:
    """Publish all result tables to a database and report the rows of each.

    Without ``url`` the tables go to an embedded Apache Derby database in a fresh folder of
    the shared checkpoint location (in-process, no server).
    """
    folder = work_folder(spark, "publish")
    outcomes = publish(spark, base_dir, year, folder, *_database(url, folder, properties))
    return writers.outcomes_frame(spark, [writers.Outcome(o.output.strip('"'), o.rows, o.error) for o in outcomes])


def publish_round_trip(
    spark: SparkSession, base_dir: str, year: int = DEFAULT_YEAR, url: str | None = None, properties=None
) -> DataFrame:
    """Publish all result tables, then return their contents as the database gives them back."""
    folder = work_folder(spark, "publish")
    url, properties = _database(url, folder, properties)
    names = [o.output for o in publish(spark, base_dir, year, folder, url, properties)]
    stored = [
        writers.long_rows(spark.read.jdbc(url, name, properties=properties), name[1:-1].replace('""', '"'), "country_iso3_code")
        for name in names
    ]
    reduce(DataFrame.unionByName, stored).write.parquet(f"{folder}/contents")
    return spark.read.parquet(f"{folder}/contents")


def silver_tables(spark: SparkSession, base_dir: str, year: int) -> dict[str, DataFrame]:
    """The five silver tables and the merged history by their table names."""
    indicators = snapshots.indicator_silver(spark, base_dir, year)
    wage = snapshots.wage_silver(spark, base_dir, year)
    tables = {
        f"{stem}_silver": indicators.where(F.col("indicator") == code).drop("indicator").withColumnsRenamed(
            {"latest_value": f"latest_{stem}", "previous_value": f"previous_{stem}"}
        )
        for code, stem in published.INDICATOR_TABLES.items()
    }
    for code, stem in published.WAGE_TABLES.items():
        tables[f"{stem}_silver"] = wage.where(F.col("dataset") == code).drop("dataset")
    tables["country_history_silver"] = published.merged_history(spark, base_dir, year)
    return tables


def write_silver_tables(
    spark: SparkSession, base_dir: str, year: int = DEFAULT_YEAR, database: str | None = None, location: str | None = None
) -> DataFrame:
    """Write the silver tables as catalog tables tagged ``quality = silver``.

    A rerun for the same year overwrites them. With ``location`` their files go there instead of the
    warehouse. Returns the rule counts, with rules named by metric: rows failing each not-null rule
    per indicator table, and the wage rule per dataset.
    """
    prefix = f"{database}." if database else ""
    tables = {prefix + name: table for name, table in silver_tables(spark, base_dir, year).items()}
    writers.write_catalog_tables(tables, {"quality": "silver"}, location)
    counts = quality.rule_counts(
        snapshots.core_yoy(spark, base_dir, year), snapshots.silver_rules(), ["indicator"]
    ).select(
        "indicator",
        F.concat(
            F.element_at(
                F.create_map(*[x for kv in published.INDICATOR_TABLES.items() for x in map(F.lit, kv)]),
                F.col("indicator"),
            ),
            F.lit("_"),
            F.col("rule"),
        ).alias("rule"),
        "passed",
        "failed",
    )
    wages_counts = snapshots.wage_rule_counts(spark, base_dir, year).select(
        F.col("dataset").alias("indicator"), "rule", "passed", "failed"
    )
    return counts.unionByName(wages_counts)


def silver_catalog_tables(spark: SparkSession, base_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Write the silver tables to the session catalog and return their contents and tag as it gives them back."""

    def stored(name: str) -> DataFrame:
        table = spark.table(name)
        area = "REF_AREA" if "REF_AREA" in table.columns else "country_iso3_code"
        quality = spark.sql(f"SHOW TBLPROPERTIES {name} ('quality')").first()["value"]
        return writers.long_rows(table, name, area).withColumn("quality", F.lit(quality))

    tables = silver_tables(spark, base_dir, year)
    writers.write_catalog_tables(tables, {"quality": "silver"}, work_folder(spark, "silver"))
    contents = reduce(DataFrame.unionByName, map(stored, tables))
    return contents.select("table_name", "quality", "area", "year", "column_name", "number", "text")


# DuckDB statement of the fan-out report: rows per area output of the restated history.
PER_AREA_TABLE_FANOUT_SQL = (
    "SELECT country_name, country_name || '_data' AS output, count(*) AS rows FROM ("
    + published.COUNTRY_HISTORY_IN_GOLD_SQL
    + ") GROUP BY country_name"
)

# DuckDB statement of the five published tables over landed and page records and the appended prices. Page
# records count after all landed ones, which their later load time states here.
REFRESH_WITH_FETCHED_RECORDS_SQL = f"""
WITH parsed AS ({feeds.PARSE_INDICATOR_PAGES_SQL}),
appended AS ({feeds.PRICE_HISTORY_APPEND_SQL}),
indicator_values AS (
  SELECT indicator, country, countryiso3code, date, value, loaded_at, load_id, pos FROM main.indicator_values
  UNION ALL
  SELECT {{'id': p.indicator_code, 'value': NULL}}, {{'id': NULL, 'value': p.country_name}}, p.countryiso3code, p.date,
         p.value, i.fetched_at + INTERVAL 1000 YEAR, p.page_id, p.pos
  FROM parsed p JOIN main.indicator_pages i USING (page_id)
),
gold_prices AS (SELECT year AS row_id, year, usd_per_troy_ounce, usd_per_kg FROM appended)
SELECT 'minimum_wage', country_iso3_code, country_region, minimum_wage_dollars, minimum_wage_gold,
       percentage_change_from_past_year FROM ({published.MINIMUM_WAGE_IN_GOLD_SQL})
UNION ALL
SELECT 'average_wage', country_iso3_code, country_region, average_wage_dollars, average_wage_gold,
       percentage_change_from_past_year FROM ({published.AVERAGE_WAGE_IN_GOLD_SQL})
UNION ALL
SELECT 'gdp_ppp', country_iso3_code, country_region, latest_gdp_ppp_dollars, gdp_ppp_gold,
       percentage_change_in_gold FROM ({published.GDP_PPP_IN_GOLD_SQL})
UNION ALL
SELECT 'gdp_ppp_per_capita', country_iso3_code, country_region, latest_gdp_ppp_per_capita_dollars, gdp_ppp_per_capita_gold,
       percentage_change_in_gold FROM ({published.GDP_PER_CAPITA_IN_GOLD_SQL})
UNION ALL
SELECT 'current_account_balance', country_iso3_code, country_region, latest_current_account_balance_dollars,
       current_account_balance_gold, percentage_change_in_gold FROM ({published.CURRENT_ACCOUNT_IN_GOLD_SQL})"""
