"""Topic records: publishing, decoding, validation and bronze rows.

Each record's JSON text is parsed once, into ``map<string, variant>``.  That one
parse gives the top-level keys (presence and count), each field's JSON type
(a quoted number is text, ``1.5`` is not an integer) and its value, and accepts
the bare tokens NaN, Infinity and -Infinity as numbers.  Malformed or
non-object text parses to NULL and is kept visible, never dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.columns import nan_to_null

MARKET_TOPIC = "market-data"
NEWS_TOPIC = "news-ingestion"

BAR_FIELDS = ("ticker", "date", "open", "high", "low", "close", "volume", "ingested_at")
NEWS_FIELDS = ("ticker", "title", "description", "url", "published_at", "source", "author",
               "ingested_at")

# Bronze column limits, in characters: ticker 10, url 500, source 100, author 200.
MAX_TICKER = 10
MAX_URL = 500
MAX_SOURCE = 100
MAX_AUTHOR = 200

_INT_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
_NUMBER_TYPE = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"
_WHOLE_DECIMAL = r"^DECIMAL\(\d+,0\)$"
_DATE_TEXT = r"^\d{4}-\d{2}-\d{2}$"
# ISO-8601 date-time: date, 'T' (or a space), time with optional fraction, optional zone.
_ISO_DATETIME = (r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)"
                 r"(Z|z|[+-]\d{2}(:?\d{2})?)?$")

RECORD_COLUMNS = ("topic", "partition", "offset", "ts", "value")


# --------------------------------------------------------------------------- parsing

def parse_object(text: Column, schema: str) -> Column:
    """One complete JSON object as ``schema``; NULL for anything else.

    The parser stops after the first value, so text behind an object, a second object or
    a stray brace would pass.  As the first of two elements of an array the object has to
    be complete, and nothing but white space may follow it.
    """
    pair = F.from_json(F.concat(F.lit("["), text, F.lit(",null]")), f"array<{schema}>",
                       {"allowSingleQuotes": "false"})
    return F.when(F.size(pair) == 2, F.try_element_at(pair, F.lit(1)))


def with_fields(records: DataFrame) -> DataFrame:
    """Adds ``_m``: the record as map<string, variant>, NULL unless one complete object.

    The map comes out of a one-element ``explode``.  A filter on anything derived
    from it (such as ``reject_reason IS NULL``) then stays above the generator:
    otherwise Catalyst would push it below the parse and copy ``from_json`` into
    the predicate once per field reference.
    """
    parsed = parse_object(F.col("value"), "map<string,variant>")
    return records.select("*", F.explode(F.array(parsed)).alias("_m"))


def _field(name: str) -> Column:
    return F.col("_m").getItem(name)


def _type(name: str) -> Column:
    return F.schema_of_variant(_field(name))


def _has(name: str) -> Column:
    return F.map_contains_key(F.col("_m"), name)


def _text(name: str) -> Column:
    """The field when it is a JSON string, else NULL."""
    return F.when(_type(name) == "STRING", F.try_variant_get(_field(name), "$", "string"))


def _number(name: str) -> Column:
    """The field as double when it is a JSON number (NaN included), else NULL."""
    return F.when(_type(name).rlike(_NUMBER_TYPE),
                  F.try_variant_get(_field(name), "$", "double"))


def _integer(name: str) -> Column:
    """The field as bigint when it is an integral JSON number that fits, else NULL."""
    t = _type(name)
    integral = t.isin(*_INT_TYPES) | t.rlike(_WHOLE_DECIMAL)
    return F.when(integral, F.try_variant_get(_field(name), "$", "bigint"))


def parse_calendar_date(text: Column) -> Column:
    """A real calendar date written yyyy-MM-dd, else NULL."""
    return F.when(text.rlike(_DATE_TEXT), F.try_to_date(text, "yyyy-MM-dd"))


def wall_clock_utc(text: Column) -> Column:
    """Date-time text without a zone, read as a UTC wall-clock time; NULL if it does not parse.

    Jobs pin the session time zone to UTC, so the cast reads the text as UTC.
    """
    return text.try_cast("timestamp_ntz").cast("timestamp")


def parse_wall_clock(text: Column) -> Column:
    """ISO-8601 date-time text as a wall-clock timestamp (UTC), any zone suffix ignored."""
    day = F.regexp_extract(text, _ISO_DATETIME, 1)
    clock = F.regexp_extract(text, _ISO_DATETIME, 2)
    return F.when(text.rlike(_ISO_DATETIME), wall_clock_utc(F.concat_ws(" ", day, clock)))


def decode_records(records: DataFrame) -> DataFrame:
    """topic, partition, offset, ts, parsed, ticker (when a JSON string), field_count."""
    m = with_fields(records)
    parsed = F.col("_m").isNotNull()
    return m.select(
        "topic", "partition", "offset", "ts",
        parsed.alias("parsed"),
        _text("ticker").alias("ticker"),
        F.when(parsed, F.size("_m")).cast("int").alias("field_count"))


# --------------------------------------------------------------------------- validation

def _first_failure(rules: list[tuple[Column, str]]) -> Column:
    out = None
    for failed, reason in rules:
        out = F.when(failed, reason) if out is None else out.when(failed, reason)
    return out.otherwise(F.lit(None).cast("string"))


def bar_events(records: DataFrame) -> DataFrame:
    """Market-data records with their decoded fields and first rejection reason.

    Rule order: bad_json, missing_field, missing_ticker, bad_date, missing_price,
    bad_volume, too_long.
    """
    m = with_fields(records.where(F.col("topic") == MARKET_TOPIC))
    ticker = _text("ticker")
    date_text = _text("date")
    trade_date = parse_calendar_date(date_text)
    prices = {c: _number(c) for c in ("open", "high", "low", "close")}
    volume = _integer("volume")
    missing_price = None
    for p in prices.values():
        bad = p.isNull() | F.isnan(p)
        missing_price = bad if missing_price is None else (missing_price | bad)
    present = None
    for f in BAR_FIELDS:
        present = _has(f) if present is None else (present & _has(f))
    reason = _first_failure([
        (F.col("_m").isNull(), "bad_json"),
        (~present, "missing_field"),
        (ticker.isNull() | (F.length(ticker) == 0), "missing_ticker"),
        (trade_date.isNull(), "bad_date"),
        (missing_price, "missing_price"),
        (volume.isNull(), "bad_volume"),
        (F.length(ticker) > MAX_TICKER, "too_long"),
    ])
    return m.select(
        *RECORD_COLUMNS, ticker.alias("ticker"), trade_date.alias("trade_date"),
        *[p.alias(c) for c, p in prices.items()], volume.alias("volume"),
        wall_clock_utc(_text("ingested_at")).alias("ingested_at"),
        reason.alias("reject_reason"))


def news_events(records: DataFrame) -> DataFrame:
    """News records with their decoded fields and first rejection reason.

    Rule order: bad_json, missing_field, missing_key, bad_timestamp, too_long.
    A NULL published_at is accepted.
    """
    m = with_fields(records.where(F.col("topic") == NEWS_TOPIC))
    ticker, url = _text("ticker"), _text("url")
    source, author = _text("source"), _text("author")
    pub_null = F.coalesce(F.is_variant_null(_field("published_at")), F.lit(False))
    pub_text = _text("published_at")
    published = parse_wall_clock(pub_text)
    present = None
    for f in NEWS_FIELDS:
        present = _has(f) if present is None else (present & _has(f))
    too_long = ((F.length(ticker) > MAX_TICKER) | (F.length(url) > MAX_URL)
                | (F.length(source) > MAX_SOURCE) | (F.length(author) > MAX_AUTHOR))
    reason = _first_failure([
        (F.col("_m").isNull(), "bad_json"),
        (~present, "missing_field"),
        (url.isNull() | (F.length(url) == 0) | ticker.isNull() | (F.length(ticker) == 0),
         "missing_key"),
        (~pub_null & published.isNull(), "bad_timestamp"),
        (F.coalesce(too_long, F.lit(False)), "too_long"),
    ])
    return m.select(
        *RECORD_COLUMNS, ticker.alias("ticker"), url.alias("url"),
        _text("title").alias("title"), _text("description").alias("description"),
        source.alias("source"), author.alias("author"),
        published.alias("published_at"),
        wall_clock_utc(_text("ingested_at")).alias("ingested_at"),
        reason.alias("reject_reason"))


def rejects(records: DataFrame) -> DataFrame:
    """Every record of either topic that fails validation, raw text kept for replay."""
    return rejects_from(bar_events(records), news_events(records))


def rejects_from(bar_ev: DataFrame | None, news_ev: DataFrame) -> DataFrame:
    """Rejects from already validated events (``bar_ev`` may be None for news only)."""
    cols = [*RECORD_COLUMNS, "reject_reason"]
    out = news_ev.where(F.col("reject_reason").isNotNull()).select(*cols)
    if bar_ev is not None:
        out = bar_ev.where(F.col("reject_reason").isNotNull()).select(*cols).unionByName(out)
    return out


# --------------------------------------------------------------------------- bronze rows

def _first_arrival(valid: DataFrame, keys: list[str], payload: list[str]) -> DataFrame:
    """One row per key: the earliest arrival by (ts, partition, offset), kept as ``arrival``.

    A ``min`` of a struct, so arrivals are combined map-side before the shuffle.
    """
    arrival = F.struct("ts", "partition", "offset").alias("arrival")
    return earliest(valid.select(*keys, arrival, *payload), keys)


def earliest(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The row with the smallest ``arrival`` of each key."""
    payload = [c for c in rows.columns if c not in keys and c != "arrival"]
    return (rows.groupBy(*keys).agg(F.min(F.struct("arrival", *payload)).alias("_w"))
            .select(*keys, "_w.arrival", *[F.col(f"_w.{c}").alias(c) for c in payload]))


BRONZE_BAR_COLUMNS = ("ticker", "date", "open", "high", "low", "close", "volume", "ingested_at")
# Declared schemas of the bronze tables and the rejects table (bars are partitioned by month).
# The stream keeps each row's arrival, so that an earlier one can still take its place.
BRONZE_BAR_SCHEMA = ("ticker string, date date, open double, high double, low double, "
                     "close double, volume bigint, ingested_at timestamp, "
                     "arrival struct<ts: timestamp, partition: int, offset: bigint>, month_key int")
BRONZE_NEWS_SCHEMA = ("news_id bigint, url string, ticker string, title string, "
                      "description string, source string, author string, "
                      "published_at timestamp, ingested_at timestamp, "
                      "arrival struct<ts: timestamp, partition: int, offset: bigint>")
REJECT_SCHEMA = ("topic string, partition int, offset bigint, ts timestamp, value string, "
                 "reject_reason string")
BRONZE_NEWS_COLUMNS = ("news_id", "url", "ticker", "title", "description", "source", "author",
                       "published_at", "ingested_at")


def bronze_bar_rows(records: DataFrame) -> DataFrame:
    """First valid arrival per exact (ticker, date); later replays and corrections ignored."""
    return bronze_bars_from(bar_events(records))


def bronze_bars_from(bar_ev: DataFrame, *extra: str) -> DataFrame:
    """Bronze bar rows from already validated market-data events; ``extra`` may ask for arrival."""
    valid = (bar_ev.where(F.col("reject_reason").isNull())
             .withColumnRenamed("trade_date", "date"))
    rows = _first_arrival(valid, ["ticker", "date"],
                          ["open", "high", "low", "close", "volume", "ingested_at"])
    return rows.select(*BRONZE_BAR_COLUMNS, *extra)


def news_id(url: Column) -> Column:
    """A 64-bit id that depends only on the url, so replays get the same id."""
    return F.xxhash64(url)


def bronze_news_rows(records: DataFrame) -> DataFrame:
    """First valid arrival per exact url, whichever ticker it came under."""
    return bronze_news_from(news_events(records))


def bronze_news_from(news_ev: DataFrame, *extra: str) -> DataFrame:
    """Bronze news rows from already validated news events; ``extra`` names more columns to keep, such as arrival."""
    valid = news_ev.where(F.col("reject_reason").isNull())
    rows = _first_arrival(valid, ["url"], ["ticker", "title", "description", "source",
                                           "author", "published_at", "ingested_at",
                                           *(name for name in extra if name != "arrival")])
    return rows.withColumn("news_id", news_id(F.col("url"))).select(*BRONZE_NEWS_COLUMNS, *extra)


# --------------------------------------------------------------------------- publishing

def _json_value(cols: list[str]) -> Column:
    """One JSON object holding exactly ``cols``, NULL fields written as null."""
    return F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "false"})


def _run_time_text(run_time: Column | None) -> Column:
    ts = run_time if run_time is not None else F.current_timestamp()
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")


def bar_event_records(latest_quotes: DataFrame, run_time: Column | None = None) -> DataFrame:
    """Market-data records from latest-pull quotes (trade_date, prices, volume).

    A key with a NULL or NaN volume or a NULL price is skipped; a NaN price is
    sent as null.  ingested_at is the run time in UTC, ISO text without zone.
    """
    ok = (F.col("volume").isNotNull() & ~F.isnan("volume") & F.col("open").isNotNull()
          & F.col("high").isNotNull() & F.col("low").isNotNull() & F.col("close").isNotNull())
    rows = latest_quotes.where(ok).select(
        F.lit(MARKET_TOPIC).alias("topic"), "ticker",
        F.date_format("trade_date", "yyyy-MM-dd").alias("date"),
        *[nan_to_null(c).alias(c) for c in ("open", "high", "low", "close")],
        F.col("volume").cast("bigint").alias("volume"),
        _run_time_text(run_time).alias("ingested_at"))
    return rows.select("topic", "ticker", "date", "open", "high", "low", "close", "volume",
                       _json_value(list(BAR_FIELDS)).alias("value"))


NEWS_BODY_SCHEMA = (
    "struct<status: string, totalResults: bigint, code: string, message: string, "
    "articles: array<struct<source: struct<id: string, name: string>, author: string, "
    "title: string, description: string, url: string, publishedAt: string>>>")


def news_article_rows(responses: DataFrame) -> DataFrame:
    """One row per listed article of every response whose body is a JSON object with status 'ok'.

    Articles need a non-empty title and url (spaces count as text).  Adds
    fetch_id, fetched_at, position (1-based), ticker (the searched symbol) and
    the article fields; description '' and author 'Unknown' when null or empty.
    """
    # One-element explode: keeps the status filter from re-parsing the body (see with_fields).
    body = F.explode(F.array(parse_object(F.col("body"), NEWS_BODY_SCHEMA)))
    ok = responses.select("fetch_id", "ticker", "fetched_at", body.alias("b")).where(
        F.col("b.status") == "ok")
    arts = ok.select("fetch_id", "ticker", "fetched_at",
                     F.posexplode("b.articles").alias("pos", "a"))
    title, url = F.col("a.title"), F.col("a.url")
    arts = arts.where(title.isNotNull() & (F.length(title) > 0)
                      & url.isNotNull() & (F.length(url) > 0))
    desc, author = F.col("a.description"), F.col("a.author")
    return arts.select(
        "fetch_id", "fetched_at", (F.col("pos") + 1).cast("int").alias("position"), "ticker",
        title.alias("title"),
        F.when(desc.isNull() | (F.length(desc) == 0), F.lit("")).otherwise(desc).alias("description"),
        url.alias("url"),
        F.col("a.publishedAt").alias("published_at"),
        F.col("a.source.name").alias("source"),
        F.when(author.isNull() | (F.length(author) == 0), F.lit("Unknown")).otherwise(author)
        .alias("author"))


def news_event_records(articles: DataFrame, run_time: Column | None = None) -> DataFrame:
    """News-ingestion records from article rows; ingested_at is the UTC run time."""
    rows = articles.withColumn("ingested_at", _run_time_text(run_time))
    return rows.select("fetch_id", "position", "ticker", "title", "description", "url",
                       "published_at", "source", "author",
                       _json_value(list(NEWS_FIELDS)).alias("value"))


def lookback_articles(articles: DataFrame, as_of: str, hours: int = 168,
                      per_ticker: int = 50) -> DataFrame:
    """Articles published from the date of (as_of 00:00 UTC - hours) through as_of.

    One row per (ticker, url), title and publish time from the latest fetch
    (greatest fetched_at, then fetch_id); each ticker's newest ``per_ticker``
    by published_at, then url.
    """
    as_of_d = F.lit(as_of).cast("date")
    start = F.to_date(F.lit(as_of).cast("timestamp") - F.expr(f"INTERVAL {int(hours)} HOURS"))
    rows = articles.withColumn("published_ts", parse_wall_clock(F.col("published_at")))
    rows = rows.where(F.col("published_ts").isNotNull()
                      & (F.to_date("published_ts") >= start)
                      & (F.to_date("published_ts") <= as_of_d))
    latest = (rows.groupBy("ticker", "url")
              .agg(F.max(F.struct("fetched_at", "fetch_id", "title", "published_ts")).alias("w"))
              .select("ticker", "url", F.col("w.title").alias("title"),
                      F.col("w.published_ts").alias("published_at")))
    rank = F.row_number().over(Window.partitionBy("ticker").orderBy(
        F.col("published_at").desc(), F.col("url").asc()))
    return (latest.withColumn("rank", rank.cast("int")).where(F.col("rank") <= per_ticker)
            .select("ticker", "url", "title", "published_at", "rank"))
