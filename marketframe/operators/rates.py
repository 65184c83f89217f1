"""Rate snapshots -> long rate rows -> one rate per currency and day.

A snapshot document carries a day (as mixed text), a base currency, a
code-to-rate map and the time it was fetched.  The same day is delivered by
several documents (daily and historical files, whole files landed twice,
revisions months later), so cleaning keeps the most recently ingested rate
per ``(currency, exchange_date)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketframe.functions.dates import parse_mixed_date, read_instant
from marketframe.operators.columns import stamp_processed_at
from marketframe.operators.common import latest_by, run_time

HISTORICAL_MARK = "/forex_historical_data/"
DAILY_MARK = "/forex_daily_data/"

_KEYS = ["currency", "exchange_date"]

#: Documents whose rates one task sorts at most, about; each holds one per currency.
TASK_DOCUMENTS = 20_000


def historical_files(snapshots: DataFrame) -> DataFrame:
    """Snapshots that came from historical (backfill) landing files."""
    return snapshots.where(F.col("file_path").contains(HISTORICAL_MARK))


def daily_files(snapshots: DataFrame) -> DataFrame:
    """Snapshots that came from daily landing files."""
    return snapshots.where(F.col("file_path").contains(DAILY_MARK))


def explode_rates(snapshots: DataFrame) -> DataFrame:
    """One row per map entry, text kept as is; empty or NULL maps give none."""
    return snapshots.select(
        "file_path",
        "date",
        "base",
        "ingested_at",
        F.explode("results").alias("currency", "rate"),
    )


def _with_parsed(snapshots: DataFrame) -> DataFrame:
    # Parse once per document, before the explode multiplies the rows.
    return snapshots.withColumns(
        {
            "_exchange_date": parse_mixed_date("date"),
            "_ingested_at": read_instant("ingested_at"),
        }
    )


def normalize_rates(snapshots: DataFrame, keep_file_path: bool = True) -> DataFrame:
    """Typed long rate rows, one per map entry of a document with a valid date.

    Columns: base_currency, exchange_date, currency, rate, ingested_at
    (instant, NULL if unreadable) and file_path.  Rates of 0.0 are kept; no
    deduplication happens here.  Documents whose date holds no valid day are
    left out; :func:`bad_date_rejects` lists them.
    """
    cols = [
        F.col("base").alias("base_currency"),
        F.col("_exchange_date").alias("exchange_date"),
        F.explode("results").alias("currency", "rate"),
        F.col("_ingested_at").alias("ingested_at"),
    ]
    if keep_file_path:
        cols.append(F.col("file_path"))
    return _with_parsed(snapshots).where(F.col("_exchange_date").isNotNull()).select(*cols)


def bad_date_rejects(snapshots: DataFrame) -> DataFrame:
    """Snapshot documents whose date text holds no valid day, reason 'bad_date'."""
    return (
        snapshots.where(parse_mixed_date("date").isNull())
        .withColumn("reason", F.lit("bad_date"))
    )


def latest_rate_per_key(
    candidates: DataFrame, with_deliveries: bool = True
) -> DataFrame:
    """Keep the most recently ingested rate per (currency, exchange_date).

    The candidate with the latest ``ingested_at`` wins, NULL times rank last
    and ties go to the larger rate (then the larger base text, so the result
    is deterministic).  ``deliveries`` counts the candidates of each key.
    """
    ts = F.col("ingested_at")
    agg = [
        latest_by(
            [ts.isNotNull(), ts, F.col("rate"), F.col("base_currency")],
            [F.col("base_currency"), F.col("rate"), ts],
        ).alias("w")
    ]
    if with_deliveries:
        agg.append(F.count(F.lit(1)).alias("deliveries"))
    out = candidates.groupBy("currency", "exchange_date").agg(*agg)
    cols = [
        F.col("w.p.base_currency").alias("base_currency"),
        "exchange_date",
        "currency",
        F.col("w.p.rate").alias("rate"),
        F.col("w.p.ingested_at").alias("ingested_at"),
    ]
    if with_deliveries:
        cols.append("deliveries")
    return out.select(*cols)


def dealt_out(snapshots: DataFrame) -> DataFrame:
    """The same documents, in tasks of about ``TASK_DOCUMENTS`` if there are more.

    Documents take little room in files, so one task of a scan may read very many;
    it would have to sort the rates of all of them before they are combined.
    """
    tasks = -(-snapshots.count() // TASK_DOCUMENTS)
    if tasks <= 1:
        return snapshots
    tasks = max(tasks, snapshots.sparkSession.sparkContext.defaultParallelism)
    return snapshots.repartition(tasks, "date", "ingested_at")


def clean_rates(snapshots: DataFrame, run_ts=None) -> DataFrame:
    """Cleaned rate rows: one per (currency, exchange_date), newest delivery.

    Columns: base_currency, exchange_date, currency, rate, ingested_at,
    processed_at (``run_ts``, one value for all rows).
    """
    latest = latest_rate_per_key(normalize_rates(dealt_out(snapshots), keep_file_path=False), with_deliveries=False)
    return stamp_processed_at(latest, run_ts)


def rate_versions(candidates: DataFrame) -> DataFrame:
    """Every version of each rate and the period in which it was current.

    At any instant the rate of a (currency, exchange_date) is that of its latest
    candidate by then (same instant: the larger one, NULL below all numbers).  A
    new version starts when that rate changes; a delivery that repeats it starts
    none.  Columns: currency, exchange_date, version (from 1), rate, valid_from,
    valid_to (NULL for the last).  Candidates without ``ingested_at`` don't count.
    """
    # One row per key and instant, combined map-side, is all that the windows sort.
    known = (
        candidates.where(F.col("ingested_at").isNotNull())
        .groupBy(*_KEYS, F.col("ingested_at").alias("valid_from"))
        .agg(F.max("rate").alias("rate"))
    )
    in_time = Window.partitionBy(*_KEYS).orderBy("valid_from")
    starts = F.lag("valid_from").over(in_time).isNull() | ~F.col("rate").eqNullSafe(F.lag("rate").over(in_time))
    return known.withColumn("_starts", starts).where("_starts").select(
        *_KEYS,
        F.row_number().over(in_time).alias("version"),
        "rate",
        "valid_from",
        F.lead("valid_from").over(in_time).alias("valid_to"),
    )


def merged_history_and_daily(snapshots: DataFrame, run_ts=None) -> DataFrame:
    """Cleaned rates of history and daily files merged, in one keyed aggregation.

    Equivalent to cleaning the historical and the daily documents separately
    and merging the daily winners into the historical ones (a matched key
    takes the daily rate only when both rates are non-NULL and differ, and
    keeps the historical base and ingestion time; daily-only keys are
    inserted).  Both winners come out of a single aggregation on
    (currency, exchange_date), combined map-side, so the snapshots are
    scanned once and no join is needed.
    """
    parsed = normalize_rates(snapshots, keep_file_path=True)
    is_hist = F.col("file_path").contains(HISTORICAL_MARK)
    is_daily = F.col("file_path").contains(DAILY_MARK)
    ts = F.col("ingested_at")
    order = [ts.isNotNull(), ts, F.col("rate"), F.col("base_currency")]
    payload = [F.col("base_currency"), F.col("rate"), ts]

    def winner(flag):
        return F.max(
            F.when(flag, F.struct(F.struct(*order).alias("o"), F.struct(*payload).alias("p")))
        )

    agg = parsed.where(is_hist | is_daily).groupBy("currency", "exchange_date").agg(
        winner(is_hist).alias("h"), winner(is_daily).alias("d")
    )
    h, d = F.col("h.p"), F.col("d.p")
    has_h = F.col("h").isNotNull()
    changed = has_h & F.col("d").isNotNull() & F.coalesce(h["rate"] != d["rate"], F.lit(False))
    return agg.select(
        F.when(has_h, h["base_currency"]).otherwise(d["base_currency"]).alias("base_currency"),
        "exchange_date",
        "currency",
        F.when(changed, d["rate"]).when(has_h, h["rate"]).otherwise(d["rate"]).alias("rate"),
        F.when(has_h, h["ingested_at"]).otherwise(d["ingested_at"]).alias("ingested_at"),
        run_time(run_ts).alias("processed_at"),
    )


def daily_rate_changes(rates: DataFrame) -> DataFrame:
    """Change of each currency's rate against its previous observed day.

    ``prev_date`` is the previous exchange_date present (gaps allowed);
    ``pct_change`` = rate / prev_rate - 1 (NULL when prev_rate is 0 or
    missing); ``log_change`` = ln(rate / prev_rate), NULL unless both rates
    are positive.  The window is partitioned by currency; cleaned rates hold
    at most one row per currency and day, so a partition is bounded by the
    calendar span.
    """
    w = Window.partitionBy("currency").orderBy("exchange_date")
    prev_rate = F.lag("rate").over(w)
    prev_date = F.lag("exchange_date").over(w)
    out = rates.select(
        "currency", "exchange_date", "rate",
        prev_date.alias("prev_date"), prev_rate.alias("prev_rate"),
    )
    r, p = F.col("rate"), F.col("prev_rate")
    return out.withColumns(
        {
            "pct_change": F.when(p != 0, r / p - 1),
            "log_change": F.when((r > 0) & (p > 0), F.ln(r / p)),
        }
    )


def cross_rates(rates: DataFrame) -> DataFrame:
    """Rate between every ordered pair of currencies quoted on the same day.

    The base currency joins each day's rows with rate 1.0.  cross_rate =
    rate(to) / rate(from), NULL when rate(from) is 0.  The self-join is on
    exchange_date, so it shuffles by day; a day holds one row per currency,
    which bounds each group by the currency list.
    """
    day = rates.select("exchange_date", "currency", "rate", "base_currency")
    bases = (
        rates.select("exchange_date", F.col("base_currency").alias("currency"))
        .distinct()
        .withColumn("rate", F.lit(1.0))
    )
    legs = day.select("exchange_date", "currency", "rate").unionByName(bases).dropDuplicates(
        ["exchange_date", "currency"]
    )
    f = legs.select(
        "exchange_date",
        F.col("currency").alias("from_currency"),
        F.col("rate").alias("from_rate"),
    )
    t = legs.select(
        "exchange_date",
        F.col("currency").alias("to_currency"),
        F.col("rate").alias("to_rate"),
    )
    return (
        f.join(t, "exchange_date")
        .where(F.col("from_currency") != F.col("to_currency"))
        .select(
            "exchange_date",
            "from_currency",
            "to_currency",
            F.when(F.col("from_rate") != 0, F.col("to_rate") / F.col("from_rate")).alias(
                "cross_rate"
            ),
        )
    )


def rebase_rates(rates: DataFrame, new_base: str = "USD") -> DataFrame:
    """Re-express each day's rates against ``new_base``.

    Days on which ``new_base`` has a non-zero rate r give every currency's
    rate / r, the old base with 1 / r and ``new_base`` itself with 1.0.
    """
    pivot = (
        rates.where((F.col("currency") == F.lit(new_base)) & (F.col("rate") != 0))
        .select("exchange_date", F.col("rate").alias("_r"))
    )
    others = rates.where(F.col("currency") != F.lit(new_base)).select(
        "exchange_date", "currency", "rate"
    )
    old_base = rates.select(
        "exchange_date", F.col("base_currency").alias("currency"), F.lit(1.0).alias("rate")
    ).dropDuplicates(["exchange_date", "currency"])
    legs = others.unionByName(old_base).dropDuplicates(["exchange_date", "currency"])
    rebased = legs.join(pivot, "exchange_date").select(
        "exchange_date",
        F.lit(new_base).alias("base_currency"),
        "currency",
        (F.col("rate") / F.col("_r")).alias("rate"),
    )
    itself = pivot.select(
        "exchange_date",
        F.lit(new_base).alias("base_currency"),
        F.lit(new_base).alias("currency"),
        F.lit(1.0).alias("rate"),
    )
    return rebased.where(F.col("currency") != F.lit(new_base)).unionByName(itself)


def monthly_rate_summary(rates: DataFrame) -> DataFrame:
    """Per currency and month: days, first, last, low, high and mean rate."""
    d = F.col("exchange_date")
    return rates.groupBy("currency", F.date_format(d, "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("days"),
        F.min_by("rate", d).alias("first_rate"),
        F.max_by("rate", d).alias("last_rate"),
        F.min("rate").alias("min_rate"),
        F.max("rate").alias("max_rate"),
        F.avg("rate").alias("avg_rate"),
    )


def top_movers(changes: DataFrame, k: int = 5) -> DataFrame:
    """Per day, the ``k`` currencies with the largest absolute relative move.

    Ties go to the smaller currency code.  ``row_number`` over a per-day
    window with a rank filter lets Spark cut each day to ``k`` rows before
    and after the shuffle.
    """
    w = Window.partitionBy("exchange_date").orderBy(
        F.abs("pct_change").desc(), F.col("currency").asc()
    )
    return (
        changes.where(F.col("pct_change").isNotNull())
        .select(
            "exchange_date",
            F.row_number().over(w).alias("rank"),
            "currency",
            "pct_change",
        )
        .where(F.col("rank") <= k)
    )


def rate_jump_flags(changes: DataFrame, threshold: float = 0.10) -> DataFrame:
    """Rows with a zero rate ('zero') or an absolute move above ``threshold``."""
    reason = F.when(F.col("rate") == 0, F.lit("zero")).when(
        F.abs("pct_change") > F.lit(threshold), F.lit("jump")
    )
    return changes.select(
        "currency", "exchange_date", "prev_rate", "rate", "pct_change", reason.alias("reason")
    ).where(F.col("reason").isNotNull())


def rate_revision_history(candidates: DataFrame) -> DataFrame:
    """Currency-days delivered with two or more different rates.

    first_rate comes from the earliest ingestion (ties: smaller rate),
    last_rate from the latest (ties: larger rate); NULL times sort after
    every instant.  One aggregation, combined map-side.
    """
    ts = F.col("ingested_at")
    r = F.col("rate")
    agg = candidates.groupBy("currency", "exchange_date").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct(r).alias("distinct_rates"),
        F.min(F.struct(ts.isNull(), ts, r)).alias("_first"),
        F.max(F.struct(ts.isNotNull(), ts, r)).alias("_last"),
        (F.max(r) - F.min(r)).alias("spread"),
    )
    return agg.where(F.col("distinct_rates") >= 2).select(
        "currency",
        "exchange_date",
        "deliveries",
        "distinct_rates",
        F.col("_first.rate").alias("first_rate"),
        F.col("_last.rate").alias("last_rate"),
        "spread",
    )


def new_currency_first_seen(candidates: DataFrame) -> DataFrame:
    """Per currency code: first and last day, first ingestion and documents."""
    return candidates.groupBy("currency").agg(
        F.min("exchange_date").alias("first_exchange_date"),
        F.max("exchange_date").alias("last_exchange_date"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.count(F.lit(1)).alias("documents"),
    )


def amounts_in_euros(orders: DataFrame, rates: DataFrame) -> DataFrame:
    """Orders with ``rate_date, rate, amount_eur`` at the last rate known on their day.

    ``orders`` has ``order_date, currency, amount`` and any other columns; every
    row stays.  Only finite rates above zero count, however old; euros have rate 1.
    Without a day, currency or rate the three columns are NULL.  Rates are carried
    to the distinct days and currencies of the orders, so a currency's series is
    as long as the calendar, however many orders it has.
    """
    usable = rates.where("rate > 0 AND rate < double('Infinity')").select(
        "currency",
        F.col("exchange_date").alias("order_date"),
        F.struct(F.col("exchange_date").alias("day"), "rate").alias("_last"),
    )
    asked = orders.where("order_date IS NOT NULL AND currency IS NOT NULL").select("currency", "order_date").distinct()
    series = (
        usable.unionByName(asked, allowMissingColumns=True).groupBy("currency", "order_date").agg(F.max("_last").alias("_last"))
    )
    carried = series.withColumn(
        "_last", F.last("_last", ignorenulls=True).over(Window.partitionBy("currency").orderBy("order_date"))
    )
    euros = (F.col("currency") == "EUR") & F.col("order_date").isNotNull()
    return (
        orders.join(carried, ["currency", "order_date"], "left")
        .withColumn("rate_date", F.when(euros, F.col("order_date")).otherwise(F.col("_last.day")))
        .withColumn("rate", F.when(euros, 1.0).otherwise(F.col("_last.rate")))
        .withColumn("amount_eur", F.col("amount") / F.col("rate"))
        .select(*orders.columns, "rate_date", "rate", "amount_eur")
    )
