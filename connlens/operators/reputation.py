"""IP reputation: parsing stored service answers, merging them into the cache,
listing addresses still to look up, and enriching connections.

The reputation of an address is ``(country, rating)``.  ``rating`` is the
verdict with the highest count in the service's ``last_analysis_stats``; on a
tie the verdict that comes first in the answer wins.  ``country`` is the ISO
code the service gives, or ``unfound`` when it gives none.  Local ends of a
connection are never looked up and get ``local`` for both.

The live lookup itself stays outside Spark: ``pending_lookups`` is the work
list, the caller stores the service's answers as rows of
``(ip, status, body, fetched_at)``, and ``parse_reputation`` and
``merge_reputation`` absorb them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from connlens.schemas import REPUTATION_COLUMNS, require_columns

# The part of an answer body that is read, as the one element of an array:
# text after the body would make a second element or break the array.  Counts
# are read as variants, which tell integers from text and fractions.
ANSWER_SCHEMA = (
    "array<struct<data:struct<attributes:struct<country:string,"
    "last_analysis_stats:map<string,variant>>>>>"
)
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_INTEGER_VARIANT = r"^(BIGINT|DECIMAL\([0-9]+,0\))$"
LOCAL = "local"
UNFOUND = "unfound"
HARMLESS = "harmless"


def parse_reputation(responses: DataFrame) -> DataFrame:
    """One ``(ip, country, rating, fetched_at)`` row per usable answer.

    An answer is usable when its status is 200 and its body is JSON whose
    ``data.attributes.last_analysis_stats`` is an object with at least one
    integer count.  Failed, empty, cut or verdict-less answers give nothing.
    Repeated answers for an address all stay.
    """
    require_columns(responses, ["ip", "status", "body", "fetched_at"], "reputation answers")
    attrs = F.get("_answer", F.lit(0))["data"]["attributes"]
    counts = F.transform_values(
        F.map_filter(attrs["last_analysis_stats"], lambda k, v: F.schema_of_variant(v).rlike(_INTEGER_VARIANT)),
        lambda k, v: F.try_variant_get(v, "$", "decimal(38,0)"),
    )
    answers = responses.where(F.col("status") == 200).select(
        "ip",
        "fetched_at",
        "body",
        F.from_json(F.concat(F.lit("["), "body", F.lit("]")), ANSWER_SCHEMA, _STRICT_JSON).alias("_answer"),
    )
    # The fields come out of a generator, so the filter below stays above it
    # and each body is parsed once, in the projection above (a plain
    # projection would let the optimizer copy the parse into the filter).
    parsed = answers.select(
        F.inline(
            F.array(
                F.struct(
                    F.col("ip").alias("ip"),
                    F.col("fetched_at").alias("fetched_at"),
                    F.col("body").alias("body"),
                    attrs["country"].alias("_country"),
                    F.when(F.size("_answer") == 1, counts).alias("_counts"),
                )
            )
        )
    )
    keys = F.map_keys("_counts")
    values = F.map_values("_counts")
    # map_keys/map_values keep the order of the body, so array_position finds
    # the first verdict holding the largest count.
    rating = F.element_at(keys, F.array_position(values, F.array_max(values)).cast("int"))
    return parsed.where(F.size("_counts") > 0).select(
        "ip",
        F.coalesce(F.col("_country"), F.lit(UNFOUND)).alias("country"),
        rating.alias("rating"),
        "fetched_at",
        "body",
    )


def usable_answers(responses: DataFrame) -> DataFrame:
    """``parse_reputation`` without the raw body."""
    return parse_reputation(responses).drop("body")


def _cache_key(cache: DataFrame) -> DataFrame:
    # One row per address; on repeats the smallest country, then the smallest
    # rating, NULLs last.
    return cache.select(
        "ip",
        F.struct(
            F.lit(0).alias("source"),
            F.col("country").isNull().alias("country_null"),
            F.col("country").alias("country_key"),
            F.col("rating").isNull().alias("rating_null"),
            F.col("rating").alias("rating_key"),
            F.lit(None).cast("timestamp").alias("fetched_at"),
            F.lit(None).cast("string").alias("body"),
            F.col("country").alias("country"),
            F.col("rating").alias("rating"),
        ).alias("pick"),
    )


def _answer_key(answers: DataFrame) -> DataFrame:
    # Among answers for one address the earliest wins, then the smallest body.
    return answers.select(
        "ip",
        F.struct(
            F.lit(1).alias("source"),
            F.lit(False).alias("country_null"),
            F.lit(None).cast("string").alias("country_key"),
            F.lit(False).alias("rating_null"),
            F.lit(None).cast("string").alias("rating_key"),
            F.col("fetched_at"),
            F.col("body"),
            F.col("country"),
            F.col("rating"),
        ).alias("pick"),
    )


def dedupe_cache(cache: DataFrame) -> DataFrame:
    """The cache with one row per address (smallest country, then rating, NULLs last)."""
    require_columns(cache, REPUTATION_COLUMNS, "reputation cache")
    picked = _cache_key(cache).groupBy("ip").agg(F.min("pick").alias("pick"))
    return picked.select("ip", F.col("pick.country").alias("country"), F.col("pick.rating").alias("rating"))


def merge_reputation(cache: DataFrame, responses: DataFrame) -> DataFrame:
    """The reputation table: one ``(ip, country, rating)`` row per address.

    Cached addresses keep their entry (repeats resolved as in ``dedupe_cache``);
    an address absent from the cache takes its earliest usable answer.  A
    fresh answer never replaces a cached entry, so merging the result with the
    same answers again changes nothing.

    Both inputs are keyed in one aggregation: a single shuffle on ``ip`` with
    map-side combining, and no join.
    """
    require_columns(cache, REPUTATION_COLUMNS, "reputation cache")
    candidates = _cache_key(cache).unionByName(_answer_key(parse_reputation(responses)))
    picked = candidates.groupBy("ip").agg(F.min("pick").alias("pick"))
    return picked.select("ip", F.col("pick.country").alias("country"), F.col("pick.rating").alias("rating"))


def new_entries(cache: DataFrame, responses: DataFrame) -> DataFrame:
    """Addresses with a usable answer and no cache row, with their earliest answer."""
    require_columns(cache, REPUTATION_COLUMNS, "reputation cache")
    candidates = _cache_key(cache.select("ip", "country", "rating")).unionByName(
        _answer_key(parse_reputation(responses))
    )
    picked = candidates.groupBy("ip").agg(F.min("pick").alias("pick"))
    return picked.where(F.col("pick.source") == 1).select(
        "ip", F.col("pick.country").alias("country"), F.col("pick.rating").alias("rating")
    )


def candidate_ends(conn: DataFrame) -> DataFrame:
    """One row per external end of a connection: the originator when
    ``is_local_src`` is false, the responder when ``is_local_dst`` is false.
    A NULL flag does not make a candidate."""
    ends = F.array(
        F.when(F.col("is_local_src") == F.lit(False), F.col("src")),
        F.when(F.col("is_local_dst") == F.lit(False), F.col("dst")),
    )
    return conn.select(F.explode(ends).alias("ip")).where(F.col("ip").isNotNull())


def known_address_rows(cache: DataFrame, responses: DataFrame) -> DataFrame:
    """One row per cache row and per usable answer: the addresses already known."""
    answered = parse_reputation(responses).select("ip")
    return cache.select("ip").unionByName(answered)


def pending_lookups(conn: DataFrame, cache: DataFrame, responses: DataFrame) -> DataFrame:
    """Distinct external addresses that have neither a cache row nor a usable answer.

    Computed as one aggregation over the candidate ends and the known
    addresses, so hot addresses are combined map-side and there is no join.
    """
    tagged = (
        candidate_ends(conn)
        .select("ip", F.lit(False).alias("known"))
        .unionByName(known_address_rows(cache, responses).select("ip", F.lit(True).alias("known")))
    )
    agg = tagged.groupBy("ip").agg(F.max("known").alias("known"))
    return agg.where(~F.col("known")).select("ip")


def lookup_backlog(conn: DataFrame, cache: DataFrame, responses: DataFrame) -> DataFrame:
    """Pending addresses with the number of connection ends that involve them,
    busiest first (then by address), to order the lookups."""
    tagged = (
        candidate_ends(conn)
        .select("ip", F.lit(1).alias("ends"), F.lit(False).alias("known"))
        .unionByName(
            known_address_rows(cache, responses).select("ip", F.lit(0).alias("ends"), F.lit(True).alias("known"))
        )
    )
    agg = tagged.groupBy("ip").agg(F.sum("ends").cast("bigint").alias("connections"), F.max("known").alias("known"))
    return agg.where(~F.col("known")).select("ip", "connections").orderBy(F.desc("connections"), F.asc("ip"))


def enrich_connections(conn: DataFrame, reputation: DataFrame, keep_source_rating: bool = False) -> DataFrame:
    """Fill ``rating_*`` and ``country_*`` for both ends of every connection.

    A local end (flag true) gets ``local`` for both, even when it is cached.
    Any other end (flag false or NULL) gets the reputation row of its exact
    address, or NULL.  ``reputation`` must hold one row per address (see
    ``merge_reputation``), so the row count is unchanged.

    With ``keep_source_rating`` the source's own reputation rating, looked up
    regardless of locality, is kept as ``source_rating`` for the risk flags;
    it costs no extra join.

    The two lookups are left joins on the address; adaptive execution
    broadcasts the reputation table when it is small and otherwise splits the
    partitions of hot addresses.
    """
    # Both lookups read the same reputation plan, so its exchange is built once
    # and reused by the second join.
    rep = reputation.select("ip", "country", "rating")
    out_cols = [c for c in conn.columns]
    rs, rd = rep.alias("_rs"), rep.alias("_rd")
    joined = conn.alias("_c").join(rs, F.col("_c.src") == F.col("_rs.ip"), "left")
    joined = joined.join(rd, F.col("_c.dst") == F.col("_rd.ip"), "left").select(
        *[F.col(f"_c.{c}") for c in out_cols],
        F.col("_rs.rating").alias("_src_rating"),
        F.col("_rs.country").alias("_src_country"),
        F.col("_rd.rating").alias("_dst_rating"),
        F.col("_rd.country").alias("_dst_country"),
    )
    local_src = F.coalesce(F.col("is_local_src"), F.lit(False))
    local_dst = F.coalesce(F.col("is_local_dst"), F.lit(False))
    filled = {
        "rating_src": F.when(local_src, F.lit(LOCAL)).otherwise(F.col("_src_rating")),
        "country_src": F.when(local_src, F.lit(LOCAL)).otherwise(F.col("_src_country")),
        "rating_dst": F.when(local_dst, F.lit(LOCAL)).otherwise(F.col("_dst_rating")),
        "country_dst": F.when(local_dst, F.lit(LOCAL)).otherwise(F.col("_dst_country")),
    }
    cols = [filled[c].alias(c) if c in filled else F.col(c) for c in out_cols]
    if keep_source_rating:
        cols.append(F.col("_src_rating").alias("source_rating"))
    return joined.select(*cols)


def risk_flags(enriched: DataFrame) -> DataFrame:
    """Add ``suspicious_ip`` and ``unfound_country`` to enriched connections.

    ``suspicious_ip`` is 1 when the source's reputation rating (looked up
    regardless of locality, kept as ``source_rating``) is not ``harmless``, 0
    when it is, and NULL when the source has no entry.  ``unfound_country`` is
    1 when the row's ``country_src`` is ``unfound``, 0 for any other value and
    NULL when it is NULL.
    """
    require_columns(enriched, ["source_rating", "country_src"], "enriched connections")
    return enriched.withColumn(
        "suspicious_ip", (F.col("source_rating") != F.lit(HARMLESS)).cast("int")
    ).withColumn("unfound_country", (F.col("country_src") == F.lit(UNFOUND)).cast("int"))


def reputation_drift(cache: DataFrame, responses: DataFrame) -> DataFrame:
    """Cached addresses whose stored answers disagree with their cache entry.

    Per cached address (repeats resolved as in ``dedupe_cache``): the number
    of usable answers, how many give another country or rating, and the
    latest disagreeing answer -- the entries worth looking up again.  One
    aggregation over the answers, joined to the deduplicated cache.
    """
    entries = dedupe_cache(cache)
    answers = usable_answers(responses).select(
        F.col("ip").alias("_ip"), F.col("country").alias("_country"), F.col("rating").alias("_rating"), "fetched_at"
    )
    joined = entries.join(answers, entries["ip"] == answers["_ip"], "inner")
    differs = ~F.col("country").eqNullSafe(F.col("_country")) | ~F.col("rating").eqNullSafe(F.col("_rating"))
    latest = F.max_by(F.struct("_country", "_rating", "fetched_at"), F.when(differs, F.col("fetched_at")))
    agg = joined.groupBy("ip", "country", "rating").agg(
        F.count("*").alias("answers"),
        F.count_if(differs).alias("disagreeing"),
        latest.alias("_latest"),
    )
    return agg.where(F.col("disagreeing") > 0).select(
        "ip",
        F.col("country").alias("cached_country"),
        F.col("rating").alias("cached_rating"),
        "answers",
        "disagreeing",
        F.col("_latest._country").alias("latest_country"),
        F.col("_latest._rating").alias("latest_rating"),
        F.col("_latest.fetched_at").alias("latest_fetched_at"),
    )
