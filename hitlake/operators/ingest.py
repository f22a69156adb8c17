"""Collector ingest: raw HTTP requests -> validated, sanitised, pseudonymised events.

Every request is judged by one ``select`` chain that names the first rule it
breaks (``reason``), in the collector's rule order; accepted rows become
stored events and rejected ones go to a quarantine table with their reason.
Bodies are parsed once into Spark's VARIANT type, which keeps the JSON type
of every field, so a number where a string is required is caught exactly.
Keyed hashes are native SHA-256 expressions (see ``functions.keyed_hash``).
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hitlake.functions import urls
from hitlake.functions.addresses import with_client_ip
from hitlake.functions.crawlers import CRAWLER_RULES, RULES_VALUES_SQL, crawler_match, is_crawler
from hitlake.functions.devices import device_fields
from hitlake.functions.keyed_hash import daily_key_pads, hmac_hex, key_pads
from hitlake.operators.catalog import EVENT_NAME_PATTERN
from hitlake.operators.folds import ordered_fold
from hitlake.operators.places import PLACE, with_places
from hitlake.plans import periods
from hitlake.session import materialize, scratch_path
from hitlake.sources import tables

MAX_BODY_BYTES = 16384
PROPERTY_KEY_PATTERN = r"^[a-z0-9][a-z0-9_-]{0,31}$"
MAX_PROPERTIES = 10
# Lower-cased user-agent markers of headless browsers.
HEADLESS_TOKENS = ["headlesschrome", "phantomjs", "slimerjs", "playwright", "puppeteer", "selenium", "cypress"]
ISO_TS = r"^\d{4}-\d{2}-\d{2}([Tt ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?([Zz]|[+-]\d{2}(:?\d{2})?)?$"
HAS_ZONE = r"([Zz]|[+-]\d{2}(:?\d{2})?)$"
NUMBER = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"
LATE = timedelta(days=7)
EARLY = timedelta(minutes=5)
COLLECTOR_KEY = {"browser": "public_key", "server": "server_event_key", "bot": "bot_key"}
INT_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]


def _v() -> Column:
    return F.col("_v")


# Body fields read by the collectors (JSON path -> column suffix).  Their JSON
# type and text are extracted once per request by ``with_fields``; the rules
# below read those columns instead of navigating the body again.
BODY_FIELDS = ["site_key", "event_type", "event_name", "session_id", "url", "referrer", "timestamp", "language",
               "timezone", "viewport", "viewport.width", "viewport.height", "screen", "screen.width",
               "screen.height", "automation", "automation.webdriver", "properties", "actor_token", "value", "unit",
               "event_id", "actor_id", "path", "user_agent", "status_code"]


def _field(path: str) -> str:
    return path.removeprefix("$.").replace(".", "__")


def with_fields(df: DataFrame) -> DataFrame:
    """Adds the parsed body ``_v`` and, per body field, its JSON type ``_t_*`` and text ``_s_*``.

    ``_v`` is guarded by ``spark_partition_id() >= 0`` (always true) to make
    it non-deterministic: the optimizer never duplicates a non-deterministic
    expression into each place that reads it, nor pushes a filter through it,
    so each body is parsed once per row instead of once per rule.
    """
    # The body is parsed wrapped in brackets: a lone object gives a one-element
    # array, while trailing content after the object ('{...}{...}', '{...} x'),
    # which the JSON reader would otherwise ignore, fails the parse.
    wrapped = F.when(F.spark_partition_id() >= 0, F.try_parse_json(F.concat(F.lit("["), F.col("body"), F.lit("]"))))
    df = df.withColumn("_wrapped", wrapped)
    single = F.try_variant_get(F.col("_wrapped"), "$[1]", "variant").isNull()
    df = df.withColumn("_v", F.when(single, F.try_variant_get(F.col("_wrapped"), "$[0]", "variant"))).drop("_wrapped")
    cols = []
    for name in BODY_FIELDS:
        path = "$." + name
        cols.append(F.schema_of_variant(F.try_variant_get(_v(), path, "variant")).alias(f"_t_{_field(path)}"))
        cols.append(F.try_variant_get(_v(), path, "string").alias(f"_s_{_field(path)}"))
    return df.select("*", F.schema_of_variant(_v()).alias("_t_body"), *cols)


def jtype(path: str) -> Column:
    """JSON type of a body field ('STRING', 'BIGINT', 'OBJECT<...>', 'VOID' for null; NULL when missing)."""
    return F.col(f"_t_{_field(path)}")


def jstr(path: str) -> Column:
    """Text of a body field (NULL when missing or not castable)."""
    return F.col(f"_s_{_field(path)}")


def _str_ok(path: str, lo: int, hi: int, required: bool) -> Column:
    t = jtype(path)
    length = F.char_length(jstr(path))
    present = (t == "STRING") & length.between(lo, hi)
    return present if required else (t.isNull() | present)


def _int_ok(path: str, lo: int, hi: int, required: bool = True, nullable: bool = False) -> Column:
    t = jtype(path)
    value = jstr(path).try_cast("bigint")
    present = t.isin(INT_TYPES) & value.between(lo, hi)
    ok = present if required else (t.isNull() | present)
    return ok | (t == "VOID") if nullable else ok


def _ts_ok(path: str, required: bool) -> Column:
    t = jtype(path)
    text = jstr(path)
    valid = (t == "STRING") & text.rlike(ISO_TS) & F.try_to_timestamp(text).isNotNull() \
        if hasattr(F, "try_to_timestamp") else (t == "STRING") & text.rlike(ISO_TS)
    return valid if required else (t.isNull() | (t == "VOID") | valid)


def _value_ok() -> Column:
    t = jtype("$.value")
    numeric_text = (t == "STRING") & jstr("$.value").rlike(NUMBER)
    return t.isNull() | (t == "VOID") | t.startswith("DECIMAL") | t.isin(INT_TYPES + ["DOUBLE", "FLOAT"]) | numeric_text


def _props_ok() -> Column:
    t = jtype("$.properties")
    inner = F.regexp_replace(t, r"^OBJECT<", "")
    scalar = ~inner.contains("OBJECT<") & ~inner.contains("ARRAY<")
    return t.isNull() | (t.startswith("OBJECT<") & scalar)


def _box_ok(name: str) -> Column:
    return (jtype(f"$.{name}").startswith("OBJECT<") & _int_ok(f"$.{name}.width", 0, 10000)
            & _int_ok(f"$.{name}.height", 0, 10000))


def schema_ok() -> Column:
    """Body fits its collector's payload schema (types, required fields and bounds)."""
    c = F.col("collector")
    browser = (_str_ok("$.site_key", 8, 64, True) & jstr("$.event_type").isin("pageview", "custom")
               & (jtype("$.event_type") == "STRING")
               & _str_ok("$.event_name", 0, 64, False) & _str_ok("$.session_id", 8, 64, True)
               & _str_ok("$.url", 0, 4096, True) & _str_ok("$.referrer", 0, 4096, False) & _ts_ok("$.timestamp", True)
               & _str_ok("$.language", 0, 35, False) & _str_ok("$.timezone", 0, 64, False)
               & _box_ok("viewport") & _box_ok("screen")
               & (jtype("$.automation").isNull() | (jtype("$.automation").startswith("OBJECT<")
                                                   & (jtype("$.automation.webdriver").isNull()
                                                      | (jtype("$.automation.webdriver") == "BOOLEAN"))))
               & _props_ok() & _str_ok("$.actor_token", 0, 2048, False) & _value_ok()
               & _str_ok("$.unit", 0, 32, False))
    server = (_str_ok("$.event_id", 1, 255, True) & _str_ok("$.event_name", 1, 64, True)
              & _str_ok("$.actor_id", 0, 255, False) & _ts_ok("$.timestamp", False) & _value_ok()
              & _str_ok("$.unit", 0, 32, False) & _str_ok("$.path", 0, 2048, False) & _props_ok())
    bot = (_str_ok("$.url", 0, 4096, True) & _str_ok("$.user_agent", 0, 1024, True)
           & _int_ok("$.status_code", 100, 599, required=False, nullable=True) & _ts_ok("$.timestamp", False))
    return F.coalesce(F.when(c == "browser", browser).when(c == "server", server).when(c == "bot", bot),
                      F.lit(False))


def parsed(requests: DataFrame) -> DataFrame:
    """Requests with the parsed body (``_v``) and payload status: oversize, malformed, schema or ok."""
    df = with_fields(requests)
    is_object = F.coalesce(F.col("_t_body").startswith("OBJECT<"), F.lit(False))
    status = (F.when(F.col("content_length") > MAX_BODY_BYTES, F.lit("oversize"))
              .when(~is_object, F.lit("malformed"))
              .when(~schema_ok(), F.lit("schema")).otherwise(F.lit("ok")))
    return df.withColumn("status", status)


def payload_parse(spark: SparkSession, base: str) -> DataFrame:
    df = parsed(tables.read(spark, base, "collector_requests"))
    name = F.when(F.col("status") == "ok", F.coalesce(jstr("$.event_name"), F.lit(""))).otherwise(F.lit(""))
    return df.select("request_id", "collector", "status", name.alias("event_name"))


def site_keys(sites: DataFrame) -> DataFrame:
    """(collector, key, site_id) for every active site's three collector keys."""
    active = sites.filter(F.col("is_active"))
    parts = [active.select(F.lit(c).alias("collector"), F.col(k).alias("key"), "site_id")
             for c, k in COLLECTOR_KEY.items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def resolve_sites(requests: DataFrame, sites: DataFrame, key: Column) -> DataFrame:
    """Adds ``site_id`` (NULL when the key matches no active site of that collector)."""
    keys = site_keys(sites)
    return requests.withColumn("_key", key).join(
        keys, (requests["collector"] == keys["collector"]) & (F.col("_key") == keys["key"]), "left") \
        .drop(keys["collector"]).drop("key", "_key")


def site_key_lookup(spark: SparkSession, base: str) -> DataFrame:
    req = tables.read(spark, base, "collector_requests")
    out = resolve_sites(req, tables.tracked_sites(spark, base), F.col("site_key"))
    return out.select("request_id", "site_id")


def client_ip_resolve(spark: SparkSession, base: str, trust_proxy: bool = True) -> DataFrame:
    req = tables.read(spark, base, "collector_requests")
    return with_client_ip(req, trust_proxy).select("request_id", "client_ip")


def with_visitor_hash(df: DataFrame, sites: DataFrame, secret: str) -> DataFrame:
    """Adds ``client_ip`` and ``visitor_hash`` (keyed by the site's public key and day) to requests with a resolved ``site_id``."""
    keys = sites.filter(F.col("is_active")).select("site_id", "public_key")
    df = df.join(keys, "site_id").withColumn("day", F.date_format("received_at", "yyyy-MM-dd"))
    day_pads = daily_key_pads(df, secret)
    df = with_client_ip(df)
    msg = F.concat_ws("|", F.col("public_key"), F.col("client_ip"), F.coalesce(F.col("user_agent"), F.lit("")))
    return df.join(day_pads, "day").withColumn("visitor_hash", hmac_hex(F.col("inner"), F.col("outer"), msg)) \
        .drop("inner", "outer", "public_key", "day")


def daily_visitor_hashes(requests: DataFrame, sites: DataFrame, secret: str = "test-hash-secret") -> DataFrame:
    """visitor_hash per browser request whose site resolves: keyed, site-scoped, rotating per UTC day."""
    df = resolve_sites(requests.filter(F.col("collector") == "browser"), sites, F.col("site_key")) \
        .filter(F.col("site_id").isNotNull())
    return with_visitor_hash(df, sites, secret).select("request_id", "visitor_hash")


def daily_visitor_hash(spark: SparkSession, base: str, secret: str = "test-hash-secret") -> DataFrame:
    return daily_visitor_hashes(tables.read(spark, base, "collector_requests"), tables.tracked_sites(spark, base),
                                secret)


def with_actor_hashes(df: DataFrame, sites: DataFrame) -> DataFrame:
    """Adds ``actor_hash`` and ``idempotency_hash`` (keyed by the site's server key) to server requests.

    Needs ``site_id`` and the extracted body fields; the per-site key pads are
    a broadcast of the (site-sized) key table.
    """
    keys = sites.filter(F.col("is_active")).select("site_id", F.col("server_event_key").alias("skey"))
    pads = key_pads(keys, "skey")
    df = df.join(keys, "site_id").join(pads, "skey")
    actor = F.coalesce(jstr("$.actor_id"), F.lit(""))
    return (df.withColumn("actor_hash", F.when(actor == "", F.lit("")).otherwise(
                hmac_hex(F.col("inner"), F.col("outer"), actor)))
            .withColumn("idempotency_hash", hmac_hex(F.col("inner"), F.col("outer"),
                                                     F.concat(F.lit("event:"), jstr("$.event_id"))))
            .drop("skey", "inner", "outer"))


def actor_hashes(requests: DataFrame, sites: DataFrame) -> DataFrame:
    """Per server request with an ok payload and a resolved site: actor and idempotency hashes."""
    df = parsed(requests.filter(F.col("collector") == "server")).filter(F.col("status") == "ok")
    df = resolve_sites(df, sites, F.col("site_key")).filter(F.col("site_id").isNotNull())
    return with_actor_hashes(df, sites).select("request_id", "site_id", "actor_hash", "idempotency_hash")


def actor_idempotency_hash(spark: SparkSession, base: str) -> DataFrame:
    return actor_hashes(tables.read(spark, base, "collector_requests"), tables.tracked_sites(spark, base))


# Actor tokens: HS256 JWTs signed with the site's server key, audience and
# issuer fixed, 30 s clock leeway, at most one hour between iat and exp,
# subject a 64-hex actor hash.
TOKEN_AUDIENCE = "web-analytics"
TOKEN_LEEWAY_SECONDS = 30
TOKEN_MAX_LIFE_SECONDS = 3600
ACTOR_HASH_PATTERN = r"^[0-9a-f]{64}$"


def _b64url(part: Column) -> Column:
    """Bytes of a base64url text without padding (NULL when it is not base64)."""
    std = F.translate(part, "-_", "+/")
    padded = F.concat(std, F.repeat(F.lit("="), (4 - F.length(std) % 4) % 4))
    return F.try_to_binary(padded, F.lit("base64"))


def actor_from_token(token: Column, server_key_inner: Column, server_key_outer: Column, public_key: Column,
                     now: Column, audience: str = TOKEN_AUDIENCE) -> Column:
    """Actor hash carried by a valid token, else ''."""
    parts = F.split(token, r"\.")
    header_b64, payload_b64, sig_b64 = F.get(parts, 0), F.get(parts, 1), F.get(parts, 2)
    header = F.from_json(F.decode(_b64url(header_b64), "UTF-8"), "alg string, typ string")
    claims_text = F.decode(_b64url(payload_b64), "UTF-8")
    claims = F.try_parse_json(claims_text)
    iss = F.try_variant_get(claims, "$.iss", "string")
    aud_t = F.schema_of_variant(F.try_variant_get(claims, "$.aud", "variant"))
    aud_ok = F.when(aud_t == "STRING", F.try_variant_get(claims, "$.aud", "string") == audience) \
        .when(aud_t.startswith("ARRAY"), F.array_contains(F.try_variant_get(claims, "$.aud", "array<string>"),
                                                          audience))
    sub = F.try_variant_get(claims, "$.sub", "string")
    iat = F.try_variant_get(claims, "$.iat", "bigint")
    exp = F.try_variant_get(claims, "$.exp", "bigint")
    nbf_t = F.schema_of_variant(F.try_variant_get(claims, "$.nbf", "variant"))
    nbf = F.try_variant_get(claims, "$.nbf", "bigint")
    now_s = F.unix_seconds(now)
    expected = hmac_hex(server_key_inner, server_key_outer, F.concat(header_b64, F.lit("."), payload_b64))
    signed = F.lower(F.hex(_b64url(sig_b64))) == expected
    valid = (F.size(parts) == 3) & (header["alg"] == "HS256") & signed & (iss == public_key) & aud_ok \
        & sub.isNotNull() & iat.isNotNull() & exp.isNotNull() \
        & (now_s <= exp + TOKEN_LEEWAY_SECONDS) & (iat <= now_s + TOKEN_LEEWAY_SECONDS) \
        & (nbf_t.isNull() | (nbf <= now_s + TOKEN_LEEWAY_SECONDS)) \
        & (exp > iat) & (exp - iat <= TOKEN_MAX_LIFE_SECONDS) & sub.rlike(ACTOR_HASH_PATTERN)
    return F.when(F.coalesce(valid, F.lit(False)), sub).otherwise(F.lit(""))


def server_key_pads(sites: DataFrame) -> DataFrame:
    """(site_id, public_key, inner, outer): HMAC pads of each active site's server key (site-sized)."""
    keys = sites.filter(F.col("is_active")).select("site_id", "public_key", F.col("server_event_key").alias("skey"))
    return keys.join(key_pads(keys, "skey"), "skey").drop("skey")


def with_token_actor(df: DataFrame, sites: DataFrame, token: Column) -> DataFrame:
    """Adds ``actor_hash`` from the request's actor token ('' without a valid one); needs ``site_id``."""
    signer = server_key_pads(sites).select("site_id", F.col("public_key").alias("_issuer"),
                                                 F.col("inner").alias("_k_inner"), F.col("outer").alias("_k_outer"))
    df = df.withColumn("_token", F.coalesce(token, F.lit(""))).join(signer, "site_id", "left")
    actor = F.when(F.col("_token") == "", F.lit("")).otherwise(F.coalesce(actor_from_token(
        F.col("_token"), F.col("_k_inner"), F.col("_k_outer"), F.col("_issuer"), F.col("received_at")), F.lit("")))
    return df.withColumn("actor_hash", actor).drop("_token", "_issuer", "_k_inner", "_k_outer")


def token_actors(requests: DataFrame, sites: DataFrame) -> DataFrame:
    """(request_id, actor_hash) for browser requests whose site resolves; '' without a valid token."""
    df = parsed(requests.filter(F.col("collector") == "browser")).filter(F.col("status") == "ok")
    df = resolve_sites(df, sites, jstr("$.site_key")).filter(F.col("site_id").isNotNull())
    return with_token_actor(df, sites, jstr("$.actor_token")).select("request_id", "actor_hash")


def actor_token_verify(spark: SparkSession, base: str) -> DataFrame:
    """Actors of all browser requests: those of signed-in visitors are stored in a table of their own."""
    requests = tables.read(spark, base, "collector_requests").unionByName(tables.read(spark, base, "identified_requests"))
    return token_actors(requests, tables.tracked_sites(spark, base))


def device_details(spark: SparkSession, base: str) -> DataFrame:
    """Device class, browser family and OS of every collector request's user agent."""
    req = tables.read(spark, base, "collector_requests")
    return req.select("request_id", *device_fields(F.col("user_agent")))


def automation_signals() -> tuple[Column, Column]:
    """(score, reasons array) from the webdriver flag and headless user-agent markers."""
    webdriver = F.coalesce((jtype("$.automation.webdriver") == "BOOLEAN") & (jstr("$.automation.webdriver") == "true"),
                           F.lit(False))
    ua = F.lower(F.coalesce(F.col("user_agent"), F.lit("")))
    headless = F.lit(False)
    for token in HEADLESS_TOKENS:
        headless = headless | ua.contains(token)
    reasons = F.array_compact(F.array(F.when(webdriver, F.lit("webdriver")),
                                      F.when(headless, F.lit("headless_user_agent"))))
    score = F.when(F.size(reasons) > 0, F.lit(100)).otherwise(F.lit(0))
    return score, reasons


def automation_assess(spark: SparkSession, base: str) -> DataFrame:
    df = parsed(tables.read(spark, base, "collector_requests")).filter(
        (F.col("collector") == "browser") & (F.col("status") == "ok"))
    score, reasons = automation_signals()
    return df.select("request_id", score.cast("int").alias("score"), F.array_join(reasons, ",").alias("reasons"))


def crawler_of_request() -> Column:
    body_ua = F.when(F.col("collector") == "bot", jstr("$.user_agent"))
    return crawler_match(F.coalesce(body_ua, F.col("user_agent")))


def crawler_match_requests(spark: SparkSession, base: str) -> DataFrame:
    df = with_fields(tables.read(spark, base, "collector_requests"))
    m = crawler_of_request()
    return df.select("request_id", *[F.coalesce(m[f], F.lit("")).alias(f) for f in ("provider", "crawler",
                                                                                        "category")])


def page_fields() -> list[Column]:
    url = jstr("$.url")
    return [urls.url_host(url).alias("host"), urls.url_path(url).alias("path")] + [
        urls.query_value(url, f).alias(f) for f in urls.UTM_FIELDS]


def sanitize_page_url(spark: SparkSession, base: str) -> DataFrame:
    df = parsed(tables.read(spark, base, "collector_requests")).filter(
        (F.col("collector") == "browser") & (F.col("status") == "ok"))
    return df.select("request_id", *page_fields())


def referrer_fields() -> list[Column]:
    ref = F.coalesce(jstr("$.referrer"), F.lit(""))
    return [F.when(ref == "", F.lit("")).otherwise(F.substring(urls.url_host(ref), 1, 255)).alias("referrer_domain"),
            F.when(ref == "", F.lit("")).otherwise(urls.url_path(ref)).alias("referrer_path")]


def sanitize_referrer(spark: SparkSession, base: str) -> DataFrame:
    df = parsed(tables.read(spark, base, "collector_requests")).filter(
        (F.col("collector") == "browser") & (F.col("status") == "ok"))
    return df.select("request_id", *referrer_fields())


def _shortest(text: Column) -> Column:
    """A rendered float with as few digits as read back as the same number; renderers may give one more than needed."""
    value = text.try_cast("double")
    digits = F.regexp_replace(F.format_string("%.15e", value), r"0*e([+-])0*(\d+)$", "e$1$2")
    fewer = F.regexp_replace(F.regexp_replace(digits, r"\.e", ".0e"), r"e\+?", "E")
    long = F.length(F.regexp_replace(F.substring_index(text, "E", 1), r"[-.]|^-?0\.0*", "")) > 16
    return F.when(long & (fewer.try_cast("double") == value), fewer).otherwise(text)


def _float_text(text: Column) -> Column:
    """A rendered number with an exponent as plain digits from 0.0001 to below 1e16, else like '1e-05' or '1e+16'."""
    text = _shortest(text)
    mantissa = F.regexp_replace(F.substring_index(text, "E", 1), r"\.0$", "")
    power = F.substring_index(text, "E", -1).try_cast("int")
    digits = F.format_string("%02d", F.abs(power))
    plain = F.regexp_replace(text.try_cast("decimal(38,21)").cast("string"), r"(\.\d+?)0+$", "$1")
    return F.when(~F.contains(text, F.lit("E")), text).when(power.between(-4, 15), plain).otherwise(
        F.concat(mantissa, F.when(power < 0, F.lit("e-")).otherwise(F.lit("e+")), digits))


def properties_fields() -> tuple[Column, Column]:
    """(valid, compact JSON text or NULL) of the body's property map."""
    raw = F.coalesce(F.get_json_object(F.col("body"), "$.properties"), F.lit("{}"))
    texts = F.map_entries(F.from_json(raw, "map<string,string>"))
    types = F.map_entries(F.from_json(raw, "map<string,variant>"))
    entries = F.transform(F.arrays_zip(texts.alias("t"), types.alias("v")), lambda e: F.struct(
        F.lower(e["t"]["key"]).alias("key"),
        F.substring(F.when(e["t"]["value"].isNull(), F.lit(""))
                    .when(F.schema_of_variant(e["v"]["value"]) == "BOOLEAN", F.initcap(e["t"]["value"]))
                    .when(F.schema_of_variant(e["v"]["value"]).rlike("^(DOUBLE|FLOAT|DECIMAL)"), _float_text(e["t"]["value"]))
                    .otherwise(e["t"]["value"]), 1, 255).alias("value")))
    valid = (F.size(texts) <= MAX_PROPERTIES) & F.forall(entries, lambda e: e["key"].rlike(PROPERTY_KEY_PATTERN))

    def last_wins(rev):
        return F.filter(rev, lambda e, i: ~F.exists(F.slice(rev, 1, i), lambda later: later["key"] == e["key"]))
    # bound to one element, the entries are worked out once instead of for every property
    kept = F.get(F.transform(F.array(F.reverse(entries)), last_wins), 0)
    return valid, F.when(valid, F.to_json(F.map_from_entries(F.array_sort(kept))))


def sanitize_properties(spark: SparkSession, base: str) -> DataFrame:
    df = parsed(tables.read(spark, base, "collector_requests")).filter(
        F.col("collector").isin("browser", "server") & (F.col("status") == "ok"))
    valid, text = properties_fields()
    return df.select("request_id", valid.alias("valid"), text.alias("properties"))


def _value_text() -> Column:
    """The value as text, exactly: a number is read as a decimal, or as it is rendered if it has over 12 places."""
    t = jtype("$.value")
    exact = F.from_json(F.col("body"), "value decimal(38,12)")["value"].cast("string")
    exact = F.regexp_replace(F.regexp_replace(exact, r"0+$", ""), r"\.$", "")
    rendered = F.get_json_object(F.col("body"), "$.value")
    number = F.when(F.abs(rendered.try_cast("double") - exact.try_cast("double")) > 0, rendered).otherwise(F.coalesce(exact, rendered))
    return F.when(t == "STRING", F.regexp_replace(jstr("$.value"), r"^\s+|\s+$", "")) \
        .when(t.isNotNull() & (t != "VOID"), number)


def metric_checks(defs: DataFrame, goals: DataFrame, df: DataFrame) -> DataFrame:
    """Adds metric_reason ('' when fine) and canonical metric_unit for custom events of resolved sites."""
    d = defs.select("site_id", "event_name", F.col("aggregation").alias("def_agg"),
                          F.col("unit").alias("def_unit"))
    steps = goals.select("site_id", F.explode(F.array("start_event", "goal_event")).alias("event_name")) \
        .distinct().withColumn("is_step", F.lit(True))
    df = df.withColumn("event_name", F.coalesce(jstr("$.event_name"), F.lit(""))) \
        .join(d, ["site_id", "event_name"], "left").join(steps, ["site_id", "event_name"], "left")
    text = _value_text()
    unit = F.coalesce(jstr("$.unit"), F.lit(""))
    has_value = text.isNotNull()
    mantissa = F.regexp_replace(F.coalesce(text, F.lit("")), r"[eE].*$", "")
    exponent = F.coalesce(F.regexp_extract(F.coalesce(text, F.lit("")), r"[eE]([+-]?\d+)$", 1).try_cast("int"),
                          F.lit(0))
    places = F.char_length(F.regexp_extract(mantissa, r"\.(\d*)$", 1)) - exponent
    dec = text.try_cast("decimal(38,10)")
    precision = has_value & (dec.isNull() | (F.abs(dec) >= F.lit(10 ** 14)) | (places > 6))
    actor = F.coalesce(jstr("$.actor_id"), F.lit(""))
    needs_actor = (F.col("collector") == "server") & (actor == "") & (
        (F.col("def_agg") == "unique_actors") | F.coalesce(F.col("is_step"), F.lit(False)))
    reason = (F.when(~F.col("event_name").rlike(EVENT_NAME_PATTERN), F.lit("bad_name"))
              .when(F.col("def_agg").isin("sum", "average") & ~has_value, F.lit("value_required"))
              .when(has_value & (unit == ""), F.lit("unit_required"))
              .when(precision, F.lit("precision"))
              .when((unit != "") & ~has_value, F.lit("value_required_for_unit"))
              .when((F.coalesce(F.col("def_unit"), F.lit("")) != "") & (F.lower(unit) != F.lower(F.col("def_unit"))),
                    F.lit("unit_mismatch"))
              .when(needs_actor, F.lit("actor_required")))
    reason = F.coalesce(reason, F.lit(""))
    canonical = F.when(reason != "", F.lit("")).when(F.coalesce(F.col("def_unit"), F.lit("")) != "",
                                                    F.col("def_unit")).otherwise(unit)
    return df.withColumn("metric_reason", reason).withColumn("metric_unit", canonical) \
        .withColumn("metric_value", F.when(reason == "", dec.cast("decimal(20,6)")))


def metric_contract(spark: SparkSession, base: str) -> DataFrame:
    req = parsed(tables.read(spark, base, "collector_requests")).filter(F.col("status") == "ok")
    req = req.filter((F.col("collector") == "server")
                     | ((F.col("collector") == "browser") & (jstr("$.event_type") == "custom")))
    key = F.when(F.col("collector") == "browser", jstr("$.site_key")).otherwise(F.col("site_key"))
    req = resolve_sites(req, tables.tracked_sites(spark, base), key).filter(F.col("site_id").isNotNull())
    out = metric_checks(tables.read(spark, base, "metric_definitions"), tables.read(spark, base, "activation_goals"),
                        req)
    return out.select("request_id", (F.col("metric_reason") == "").alias("ok"),
                      F.col("metric_reason").alias("reason"), F.col("metric_unit").alias("unit"))


def with_patterns(df: DataFrame, sites: DataFrame) -> DataFrame:
    return df.join(sites.select("site_id", "allowed_domains"), "site_id", "left")


def domain_allow(spark: SparkSession, base: str) -> DataFrame:
    req = parsed(tables.read(spark, base, "collector_requests")).filter(F.col("collector") == "browser")
    sites = tables.tracked_sites(spark, base)
    req = with_patterns(resolve_sites(req, sites, F.col("site_key")).filter(F.col("site_id").isNotNull()), sites)
    return req.select("request_id",
                      urls.host_allowed(urls.origin_host(F.col("origin")), F.col("allowed_domains")).alias("origin_ok"),
                      urls.host_allowed(urls.url_host(F.coalesce(jstr("$.url"), F.lit(""))),
                                        F.col("allowed_domains")).alias("page_ok"))


def _occurred(default_now: bool) -> tuple[Column, Column, Column]:
    """(occurred_at, naive flag, outside-window flag) with now = received_at."""
    text = jstr("$.timestamp")
    present = text.isNotNull()
    naive = present & ~text.rlike(HAS_ZONE)
    ts = F.try_to_timestamp(text) if hasattr(F, "try_to_timestamp") else text.try_cast("timestamp")
    occurred = F.when(present, ts).otherwise(F.col("received_at") if default_now else F.lit(None))
    late = occurred < F.col("received_at") - F.make_dt_interval(F.lit(7))
    early = occurred > F.col("received_at") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(5))
    return occurred, naive, F.coalesce(late | early, F.lit(True))


def judge_browser(requests: DataFrame, sites: DataFrame, defs: DataFrame, goals: DataFrame) -> DataFrame:
    """Browser requests with outcome and reason in rule order, plus the fields of the stored event."""
    df = parsed(requests.filter(F.col("collector") == "browser"))
    df = resolve_sites(df, sites, jstr("$.site_key"))
    df = with_patterns(df, sites)
    df = metric_checks(defs, goals, df)
    occurred, naive, outside = _occurred(default_now=False)
    event_type = jstr("$.event_type")
    name = F.coalesce(jstr("$.event_name"), F.lit(""))
    bad_name = F.when(event_type == "custom", ~name.rlike(EVENT_NAME_PATTERN)).otherwise(name != "")
    props_valid, props_text = properties_fields()
    has_value = _value_text().isNotNull()
    unit = F.coalesce(jstr("$.unit"), F.lit(""))
    crawler_ua = is_crawler(F.col("user_agent"))
    reason = (F.when(F.col("status") == "oversize", F.lit("oversize"))
              .when(F.col("status") != "ok", F.lit("bad_payload"))
              .when(F.col("site_id").isNull(), F.lit("unknown_site"))
              .when(~urls.host_allowed(urls.origin_host(F.col("origin")), F.col("allowed_domains")),
                    F.lit("origin_not_allowed"))
              .when(~urls.host_allowed(urls.url_host(jstr("$.url")), F.col("allowed_domains")),
                    F.lit("url_not_allowed"))
              .when(bad_name, F.lit("bad_event_name"))
              .when(naive, F.lit("naive_timestamp"))
              .when(outside, F.lit("outside_window"))
              .when(crawler_ua, F.lit("~dropped"))
              .when(~props_valid, F.lit("bad_properties"))
              .when((event_type == "custom") & (F.col("metric_reason") != ""), F.lit("bad_metric"))
              .when((event_type == "pageview") & (has_value | (unit != "")), F.lit("pageview_value"))
              .otherwise(F.lit("")))
    df = df.withColumn("_reason", reason)
    score, reasons = automation_signals()
    # body fields still read when the stored event is built
    fields = [f"_s_{_field(path)}" for path in ("site_key", "session_id", "language", "timezone", "viewport.width",
                                                 "viewport.height", "screen.width", "screen.height", "actor_token")]
    return df.select(
        "request_id", "received_at", "site_id", "body", "user_agent", "remote_addr", "x_forwarded_for",
        "cf_connecting_ip", "collector", "site_key", *fields,
        F.when(F.col("_reason") == "", F.lit("accepted")).when(F.col("_reason") == "~dropped", F.lit("dropped"))
        .otherwise(F.lit("rejected")).alias("outcome"),
        F.when(F.col("_reason").startswith("~"), F.lit("")).otherwise(F.col("_reason")).alias("reason"),
        occurred.alias("occurred_at"), event_type.alias("event_type"), name.alias("event_name"),
        F.when(event_type == "custom", F.col("metric_value")).alias("metric_value"),
        F.when(event_type == "custom", F.col("metric_unit")).otherwise(F.lit("")).alias("metric_unit"),
        props_text.alias("properties"), score.alias("automation_score"), reasons.alias("automation_reasons"),
        *page_fields(), *referrer_fields())


def event_columns(**filled: Column) -> list[Column]:
    """All stored event columns in order; those that a collector doesn't fill are empty or zero."""
    def blank(name: str) -> Column:
        if name.endswith(("_width", "_height")):
            return F.lit(0)
        return F.array().cast("array<string>") if name == "automation_reasons" else F.lit("")

    filled.setdefault("automation_score", F.lit(0))
    filled["automation_score"] = filled["automation_score"].cast("smallint")
    return [filled.get(name, blank(name)).alias(name) for name in tables.EVENT_COLUMNS]


def browser_events(judged: DataFrame, sites: DataFrame, secret: str, ip_ranges: DataFrame | None = None) -> DataFrame:
    """Stored events of the accepted browser requests, with their places if ``ip_ranges`` are given.

    The visitor hash (per-day key pads) and the token actor (per-site key
    pads) are computed on the accepted rows with two joins against small
    tables, without parsing again.
    """
    accepted = judged.filter(F.col("outcome") == "accepted")
    accepted = with_token_actor(with_visitor_hash(accepted, sites, secret), sites, F.col("_s_actor_token"))
    accepted = with_places(accepted, ip_ranges)
    device, browser, system = device_fields(F.col("user_agent"))
    same = [*PLACE, "site_id", "event_type", "event_name", "occurred_at", "received_at", "visitor_hash", "actor_hash",
            "metric_value", "metric_unit", "path", "referrer_domain", "referrer_path", *urls.UTM_FIELDS,
            "automation_score", "automation_reasons", "properties"]
    sizes = {f"{box}_{side}": jstr(f"$.{box}.{side}").try_cast("int")
             for box in ("viewport", "screen") for side in ("width", "height")}
    return accepted.select(*event_columns(
        id=F.col("request_id"), source=F.lit("browser"), session_id=jstr("$.session_id"),
        device=device, browser=browser, operating_system=system,
        language=F.coalesce(jstr("$.language"), F.lit("")), client_timezone=F.coalesce(jstr("$.timezone"), F.lit("")),
        **sizes, **{name: F.col(name) for name in same}))


def quarantined(judged: DataFrame) -> DataFrame:
    """Rejected requests with their reason and body."""
    return judged.filter(F.col("outcome") == "rejected").select(
        "request_id", "received_at", "collector", "reason", "body")


def _append(rows: DataFrame, path: str) -> None:
    rows.write.mode("append").option("compression", "zstd").parquet(path)


def ingest_browser(requests: DataFrame, sites: DataFrame, defs: DataFrame, goals: DataFrame, out_root: str,
                   secret: str = "test-hash-secret", ip_ranges: DataFrame | None = None) -> DataFrame:
    """Judge, then write accepted events and the quarantine; returns (request_id, outcome, reason)."""
    judged = materialize(judge_browser(requests, sites, defs, goals), "judged-browser")
    _append(browser_events(judged, sites, secret, ip_ranges), f"{out_root}/analytics_events")
    _append(quarantined(judged), f"{out_root}/quarantine")
    return judged.select("request_id", "outcome", "reason")


def ingest_browser_events(spark: SparkSession, base: str) -> DataFrame:
    return ingest_browser(tables.read(spark, base, "collector_requests"), tables.tracked_sites(spark, base),
                          tables.read(spark, base, "metric_definitions"), tables.read(spark, base, "activation_goals"),
                          scratch_path(spark, "ingest-browser"), ip_ranges=tables.read(spark, base, "ip_ranges"))


def complete_browser_events(spark: SparkSession, base: str) -> DataFrame:
    """The stored event of every accepted browser request, those of signed-in visitors included."""
    requests = tables.read(spark, base, "collector_requests").unionByName(tables.read(spark, base, "identified_requests"))
    run = scratch_path(spark, "browser-events")
    ingest_browser(requests, tables.tracked_sites(spark, base), tables.read(spark, base, "metric_definitions"),
                   tables.read(spark, base, "activation_goals"), run, ip_ranges=tables.read(spark, base, "ip_ranges"))
    stored = spark.read.parquet(f"{run}/analytics_events")
    return stored.select(
        F.col("id").alias("request_id"), "site_id", "event_type", "event_name", "occurred_at", "visitor_hash", "session_id",
        "actor_hash", "metric_value", "metric_unit", "path", "referrer_domain", "referrer_path", *urls.UTM_FIELDS, *PLACE,
        "device", "browser", "operating_system", "language", "client_timezone",
        F.col("automation_score").cast("int").alias("automation_score"), "properties")


def judge_server(requests: DataFrame, sites: DataFrame, defs: DataFrame, goals: DataFrame,
                 accepted_before: DataFrame | None = None) -> DataFrame:
    """Server requests with outcome and reason.

    Duplicates are recognised before validation: per (site, event_id) the
    first request (received_at, request_id order) that passes every rule is
    accepted; later ones are duplicates; earlier failing ones keep their
    reason.  ``accepted_before`` (site_id, event_id) holds keys accepted in
    earlier runs, which make every request of that key a duplicate.

    The checked requests are stored before their duplicates are looked for:
    each body is parsed once, although the search reads the requests twice.
    """
    df = parsed(requests.filter(F.col("collector") == "server"))
    df = resolve_sites(df, sites, F.col("site_key"))
    df = metric_checks(defs, goals, df)
    occurred, naive, outside = _occurred(default_now=True)
    path = F.coalesce(jstr("$.path"), F.lit(""))
    bad_path = (path != "") & (~path.startswith("/") | path.contains("?") | path.contains("#")
                               | (F.char_length(path) > 2048))
    props_valid, props_text = properties_fields()
    early = (F.when(F.col("status") == "oversize", F.lit("oversize"))
             .when(F.col("status") != "ok", F.lit("bad_payload"))
             .when(F.col("site_id").isNull(), F.lit("unknown_site")))
    late = (F.when(naive, F.lit("naive_timestamp")).when(outside, F.lit("outside_window"))
            .when(F.col("metric_reason") != "", F.lit("bad_metric")).when(bad_path, F.lit("bad_path"))
            .when(~props_valid, F.lit("bad_properties")))
    # body fields still read when the stored event is built
    fields = [f"_s_{_field(path)}" for path in ("event_id", "event_name", "actor_id", "path")]
    df = materialize(df.select(
        "request_id", "received_at", "site_id", "body", "collector", *fields, "metric_value", "metric_unit",
        early.alias("_early"), late.alias("_late"), jstr("$.event_id").alias("event_id"), occurred.alias("occurred_at"),
        props_text.alias("properties")), "checked-server")
    passing = df.filter(F.col("_early").isNull() & F.col("_late").isNull())
    firsts = passing.groupBy("site_id", "event_id").agg(
        F.min(F.struct("received_at", "request_id")).alias("_first"))
    df = df.join(firsts, ["site_id", "event_id"], "left")
    if accepted_before is not None:
        df = df.join(accepted_before.withColumn("_seen", F.lit(True)), ["site_id", "event_id"], "left")
    else:
        df = df.withColumn("_seen", F.lit(None).cast("boolean"))
    me = F.struct("received_at", "request_id")
    duplicate = F.col("_early").isNull() & (F.coalesce(F.col("_seen"), F.lit(False)) | (me > F.col("_first")))
    outcome = (F.when(F.col("_early").isNotNull(), F.lit("rejected")).when(duplicate, F.lit("duplicate"))
               .when(F.col("_late").isNotNull(), F.lit("rejected")).otherwise(F.lit("accepted")))
    reason = F.when(outcome == "rejected", F.coalesce(F.col("_early"), F.col("_late"))).otherwise(F.lit(""))
    return df.withColumn("outcome", outcome).withColumn("reason", reason).withColumn(
        "seen", F.col("site_id").isNotNull())


def server_events(judged: DataFrame, sites: DataFrame) -> DataFrame:
    """Stored events of the accepted server requests."""
    same = ["site_id", "occurred_at", "received_at", "actor_hash", "idempotency_hash", "metric_value", "metric_unit",
            "properties"]
    return with_actor_hashes(judged.filter(F.col("outcome") == "accepted"), sites).select(*event_columns(
        id=F.col("request_id"), event_type=F.lit("custom"), event_name=jstr("$.event_name"), source=F.lit("server"),
        path=F.coalesce(jstr("$.path"), F.lit("")), **{name: F.col(name) for name in same}))


def ingest_server(requests: DataFrame, sites: DataFrame, defs: DataFrame, goals: DataFrame, out_root: str,
                  accepted_before: DataFrame | None = None) -> DataFrame:
    """Judge, then write accepted events, the quarantine and each site's advanced server clock."""
    judged = materialize(judge_server(requests, sites, defs, goals, accepted_before), "judged-server")
    _append(server_events(judged, sites), f"{out_root}/analytics_events")
    _append(quarantined(judged), f"{out_root}/quarantine")
    _write_clocks(judged, sites, "server", out_root)
    return judged.select("request_id", "outcome", "reason")


def ingest_server_events(spark: SparkSession, base: str) -> DataFrame:
    return ingest_server(tables.read(spark, base, "collector_requests"), tables.tracked_sites(spark, base),
                         tables.read(spark, base, "metric_definitions"), tables.read(spark, base, "activation_goals"),
                         scratch_path(spark, "ingest-server"))


def judge_bot(requests: DataFrame, sites: DataFrame) -> DataFrame:
    df = parsed(requests.filter(F.col("collector") == "bot"))
    df = with_patterns(resolve_sites(df, sites, F.col("site_key")), sites)
    occurred, naive, outside = _occurred(default_now=True)
    crawler = crawler_match(jstr("$.user_agent"))
    reason = (F.when(F.col("status") == "oversize", F.lit("oversize"))
              .when(F.col("status") != "ok", F.lit("bad_payload"))
              .when(F.col("site_id").isNull(), F.lit("unknown_site"))
              .when(~urls.host_allowed(urls.url_host(jstr("$.url")), F.col("allowed_domains")),
                    F.lit("url_not_allowed"))
              .when(crawler.isNull(), F.lit("~unrecognized"))
              .when(naive, F.lit("naive_timestamp"))
              .when(outside, F.lit("outside_window")).otherwise(F.lit("")))
    outcome = F.when(reason == "", F.lit("accepted")).when(reason == "~unrecognized", F.lit("unrecognized")) \
        .otherwise(F.lit("rejected"))
    ok = reason == ""
    seen = F.col("site_id").isNotNull() & urls.host_allowed(urls.url_host(jstr("$.url")), F.col("allowed_domains"))
    return df.select(
        "request_id", "received_at", "site_id", "body", "collector", outcome.alias("outcome"),
        F.coalesce(seen, F.lit(False)).alias("seen"),
        F.when(reason.startswith("~"), F.lit("")).otherwise(reason).alias("reason"),
        *[F.when(ok, crawler[f]).otherwise(F.lit("")).alias(f) for f in ("provider", "crawler", "category")],
        occurred.alias("occurred_at"), urls.url_path(jstr("$.url")).alias("path"),
        jstr("$.status_code").try_cast("int").alias("status_code"))


def crawler_hits(judged: DataFrame) -> DataFrame:
    """Stored crawler events of the accepted crawler requests."""
    return judged.filter(F.col("outcome") == "accepted").select(
        F.col("request_id").alias("id"), "site_id", "occurred_at", "received_at", "path", "status_code", "provider",
        "crawler", "category", F.lit("user_agent").alias("verification"))


def ingest_bot(requests: DataFrame, sites: DataFrame, out_root: str) -> DataFrame:
    """Judge, then write accepted crawler events, the quarantine and each site's advanced crawler clock."""
    judged = materialize(judge_bot(requests, sites), "judged-bot")
    _append(crawler_hits(judged), f"{out_root}/crawler_events")
    _append(quarantined(judged), f"{out_root}/quarantine")
    _write_clocks(judged, sites, "bot", out_root)
    return judged.select("request_id", "outcome", "reason", "provider", "crawler", "category")


def ingest_crawler_hits(spark: SparkSession, base: str) -> DataFrame:
    return ingest_bot(tables.read(spark, base, "collector_requests"), tables.tracked_sites(spark, base),
                      scratch_path(spark, "ingest-bot"))


# A collector clock moves on a seen call only when it is unset or older than this.
HEARTBEAT_SECONDS = 5 * 60
CLOCK_SCHEMA = "site_id long, collector string, last_seen_at timestamp, last_event_at timestamp"
# Columns of the site table that hold each collector's clocks start with this.
SITE_CLOCKS = {"server": "server_event_collector", "bot": "bot_collector"}


def site_clocks(sites: DataFrame, collector: str) -> DataFrame:
    """Clocks of one collector as the site table holds them."""
    prefix = SITE_CLOCKS[collector]
    return sites.select("site_id", F.lit(collector).alias("collector"), F.col(f"{prefix}_last_seen_at").alias("last_seen_at"),
                        F.col(f"{prefix}_last_event_at").alias("last_event_at"))


def clock_calls(judged: DataFrame) -> DataFrame:
    """The judged server or crawler calls that a clock sees."""
    return judged.filter("seen").select("site_id", "collector", "received_at", "request_id",
                                        (F.col("outcome") == "accepted").alias("accepted"))


def advance_clocks(calls: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Clocks per (site, collector) after ``calls``, starting from ``stored`` ones (unset by default).

    An accepted call sets both clocks, whatever they were, so only the calls
    after the last accepted one need to be replayed in order.
    """
    keys = ["site_id", "collector"]
    stored = calls.sparkSession.createDataFrame([], CLOCK_SCHEMA) if stored is None else stored
    place = F.struct("received_at", "request_id")
    start = calls.groupBy(*keys).agg(F.max(F.when(F.col("accepted"), place)).alias("_last")).join(stored, keys, "full") \
        .select(*keys, "_last", *[F.coalesce("_last.received_at", c).alias(c) for c in ("last_seen_at", "last_event_at")])
    later = calls.join(start, keys).filter(F.col("_last").isNull() | (place > F.col("_last"))).select(
        *keys, F.unix_micros("received_at").alias("t"),
        F.coalesce(F.unix_micros("last_seen_at"), F.lit(0)).alias("seen")).distinct()  # unset counts as long ago
    gap = HEARTBEAT_SECONDS * 1_000_000

    def step(clock, row):
        site_id, collector, t, seen = row
        clock = seen if clock is None else clock
        clock = t if t - clock > gap else clock
        return clock, (site_id, collector, clock)

    moved = ordered_fold(later, keys, ["t"], step, "site_id long, collector string, seen long", lambda: None) \
        .groupBy(*keys).agg(F.timestamp_micros(F.max("seen")).alias("_moved"))
    return start.join(moved, keys, "left").select(
        *keys, F.coalesce("_moved", "last_seen_at").alias("last_seen_at"), "last_event_at")


def _write_clocks(judged: DataFrame, sites: DataFrame, collector: str, out_root: str) -> None:
    clocks = advance_clocks(clock_calls(judged), site_clocks(sites, collector))
    clocks.drop("collector").write.mode("overwrite").parquet(f"{out_root}/collector_clocks/collector={collector}")


def collector_clocks(requests: DataFrame, sites: DataFrame, defs: DataFrame, goals: DataFrame,
                     now=periods.DEFAULT_NOW) -> DataFrame:
    """Server and crawler clocks of every site with a seen call, and whether they moved in the last 24 hours."""
    calls = clock_calls(judge_server(requests, sites, defs, goals)).unionByName(clock_calls(judge_bot(requests, sites)))
    clocks = advance_clocks(materialize(calls, "clock-calls"))
    day_ago = F.lit(periods.utc_naive(periods.parse_now(now))) - F.expr("INTERVAL 24 HOURS")
    state = (F.when(F.col("last_seen_at").isNull(), F.lit("never_seen"))
             .when(F.col("last_seen_at") >= day_ago, F.lit("active")).otherwise(F.lit("stale")))
    return clocks.withColumn("state", state)


def collector_heartbeat(spark: SparkSession, base: str, now=periods.DEFAULT_NOW) -> DataFrame:
    return collector_clocks(tables.read(spark, base, "collector_requests"), tables.tracked_sites(spark, base),
                            tables.read(spark, base, "metric_definitions"), tables.read(spark, base, "activation_goals"),
                            now)


# DuckDB statement of the collector key lookup.
SITE_KEY_LOOKUP_SQL = """
WITH keys AS (
  SELECT 'browser' AS collector, public_key AS key, site_id FROM tracked_sites WHERE is_active
  UNION ALL SELECT 'server', server_event_key, site_id FROM tracked_sites WHERE is_active
  UNION ALL SELECT 'bot', bot_key, site_id FROM tracked_sites WHERE is_active
)
SELECT r.request_id, k.site_id FROM collector_requests r LEFT JOIN keys k
  ON k.collector = r.collector AND k.key = r.site_key
"""


# DuckDB statement of the payload status of every collector request.
PAYLOAD_PARSE_SQL = r"""
WITH r AS (
  SELECT request_id, collector, content_length, body,
         CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS is_object
  FROM collector_requests
), t AS (
  SELECT *,
    CASE WHEN is_object THEN body END AS j
  FROM r
), f AS (
  SELECT *,
    json_type(j, '$.site_key') AS t_site_key, json_extract_string(j, '$.site_key') AS s_site_key,
    json_type(j, '$.event_type') AS t_event_type, json_extract_string(j, '$.event_type') AS s_event_type,
    json_type(j, '$.event_name') AS t_event_name, json_extract_string(j, '$.event_name') AS s_event_name,
    json_type(j, '$.session_id') AS t_session_id, json_extract_string(j, '$.session_id') AS s_session_id,
    json_type(j, '$.url') AS t_url, json_extract_string(j, '$.url') AS s_url,
    json_type(j, '$.referrer') AS t_referrer, json_extract_string(j, '$.referrer') AS s_referrer,
    json_type(j, '$.timestamp') AS t_timestamp, json_extract_string(j, '$.timestamp') AS s_timestamp,
    json_type(j, '$.language') AS t_language, json_extract_string(j, '$.language') AS s_language,
    json_type(j, '$.timezone') AS t_timezone, json_extract_string(j, '$.timezone') AS s_timezone,
    json_type(j, '$.viewport') AS t_viewport, json_type(j, '$.viewport.width') AS t_vw,
    json_type(j, '$.viewport.height') AS t_vh, json_extract_string(j, '$.viewport.width') AS s_vw,
    json_extract_string(j, '$.viewport.height') AS s_vh,
    json_type(j, '$.screen') AS t_screen, json_type(j, '$.screen.width') AS t_sw,
    json_type(j, '$.screen.height') AS t_sh, json_extract_string(j, '$.screen.width') AS s_sw,
    json_extract_string(j, '$.screen.height') AS s_sh,
    json_type(j, '$.automation') AS t_automation, json_type(j, '$.automation.webdriver') AS t_webdriver,
    json_type(j, '$.properties') AS t_properties,
    json_type(j, '$.actor_token') AS t_actor_token, json_extract_string(j, '$.actor_token') AS s_actor_token,
    json_type(j, '$.value') AS t_value, json_extract_string(j, '$.value') AS s_value,
    json_type(j, '$.unit') AS t_unit, json_extract_string(j, '$.unit') AS s_unit,
    json_type(j, '$.event_id') AS t_event_id, json_extract_string(j, '$.event_id') AS s_event_id,
    json_type(j, '$.actor_id') AS t_actor_id, json_extract_string(j, '$.actor_id') AS s_actor_id,
    json_type(j, '$.path') AS t_path, json_extract_string(j, '$.path') AS s_path,
    json_type(j, '$.user_agent') AS t_user_agent, json_extract_string(j, '$.user_agent') AS s_user_agent,
    json_type(j, '$.status_code') AS t_status_code, json_extract_string(j, '$.status_code') AS s_status_code
  FROM t
), c AS (
  SELECT *,
    (t_timestamp = 'VARCHAR'
     AND regexp_full_match(s_timestamp,
       '\d{4}-\d{2}-\d{2}([Tt ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?([Zz]|[+-]\d{2}(:?\d{2})?)?')
     AND try_cast(s_timestamp AS TIMESTAMPTZ) IS NOT NULL) AS ts_ok,
    (t_value IS NULL OR t_value IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
     OR (t_value = 'VARCHAR' AND regexp_full_match(s_value, '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*')))
      AS value_ok,
    (t_properties IS NULL OR (t_properties = 'OBJECT' AND NOT list_bool_or(list_transform(
       json_keys(j, '$.properties'),
       lambda k: json_type(json_extract(j, '$.properties'), '$."' || k || '"') IN ('OBJECT', 'ARRAY')))
       IS TRUE)) AS props_ok
  FROM f
), s AS (
  SELECT request_id, collector, content_length, is_object, s_event_name,
    CASE collector
      WHEN 'browser' THEN
        t_site_key = 'VARCHAR' AND length(s_site_key) BETWEEN 8 AND 64
        AND t_event_type = 'VARCHAR' AND s_event_type IN ('pageview', 'custom')
        AND (t_event_name IS NULL OR (t_event_name = 'VARCHAR' AND length(s_event_name) <= 64))
        AND t_session_id = 'VARCHAR' AND length(s_session_id) BETWEEN 8 AND 64
        AND t_url = 'VARCHAR' AND length(s_url) <= 4096
        AND (t_referrer IS NULL OR (t_referrer = 'VARCHAR' AND length(s_referrer) <= 4096))
        AND ts_ok
        AND (t_language IS NULL OR (t_language = 'VARCHAR' AND length(s_language) <= 35))
        AND (t_timezone IS NULL OR (t_timezone = 'VARCHAR' AND length(s_timezone) <= 64))
        AND t_viewport = 'OBJECT' AND t_vw IN ('BIGINT', 'UBIGINT') AND t_vh IN ('BIGINT', 'UBIGINT')
        AND try_cast(s_vw AS BIGINT) BETWEEN 0 AND 10000 AND try_cast(s_vh AS BIGINT) BETWEEN 0 AND 10000
        AND t_screen = 'OBJECT' AND t_sw IN ('BIGINT', 'UBIGINT') AND t_sh IN ('BIGINT', 'UBIGINT')
        AND try_cast(s_sw AS BIGINT) BETWEEN 0 AND 10000 AND try_cast(s_sh AS BIGINT) BETWEEN 0 AND 10000
        AND (t_automation IS NULL OR (t_automation = 'OBJECT' AND (t_webdriver IS NULL OR t_webdriver = 'BOOLEAN')))
        AND props_ok
        AND (t_actor_token IS NULL OR (t_actor_token = 'VARCHAR' AND length(s_actor_token) <= 2048))
        AND value_ok AND (t_unit IS NULL OR (t_unit = 'VARCHAR' AND length(s_unit) <= 32))
      WHEN 'server' THEN
        t_event_id = 'VARCHAR' AND length(s_event_id) BETWEEN 1 AND 255
        AND t_event_name = 'VARCHAR' AND length(s_event_name) BETWEEN 1 AND 64
        AND (t_actor_id IS NULL OR (t_actor_id = 'VARCHAR' AND length(s_actor_id) <= 255))
        AND (t_timestamp IS NULL OR t_timestamp = 'NULL' OR ts_ok) AND value_ok
        AND (t_unit IS NULL OR (t_unit = 'VARCHAR' AND length(s_unit) <= 32))
        AND (t_path IS NULL OR (t_path = 'VARCHAR' AND length(s_path) <= 2048)) AND props_ok
      WHEN 'bot' THEN
        t_url = 'VARCHAR' AND length(s_url) <= 4096
        AND t_user_agent = 'VARCHAR' AND length(s_user_agent) <= 1024
        AND (t_status_code IS NULL OR t_status_code = 'NULL'
             OR (t_status_code IN ('BIGINT', 'UBIGINT') AND try_cast(s_status_code AS BIGINT) BETWEEN 100 AND 599))
        AND (t_timestamp IS NULL OR t_timestamp = 'NULL' OR ts_ok)
    END AS fits
  FROM c
)
SELECT request_id, collector,
       CASE WHEN content_length > 16384 THEN 'oversize' WHEN NOT is_object THEN 'malformed'
            WHEN NOT coalesce(fits, false) THEN 'schema' ELSE 'ok' END AS status,
       CASE WHEN content_length <= 16384 AND is_object AND coalesce(fits, false)
            THEN coalesce(s_event_name, '') ELSE '' END AS event_name
FROM s
"""


# DuckDB statements of the per-request checks, over requests whose payload is 'ok'.
_OK_REQUESTS_SQL = "WITH p AS (" + PAYLOAD_PARSE_SQL + """),
ok AS (
  SELECT r.* REPLACE (CASE WHEN json_valid(r.body) THEN r.body END AS body)
  FROM collector_requests r JOIN p USING (request_id) WHERE p.status = 'ok'
)
"""

# URL parts with the generic-syntax expression; host normalised (port first, then dots).
_URL_RE_SQL = r"'^(?:([A-Za-z][A-Za-z0-9+.\-]*):)?(?://([^/?#]*))?([^?#]*)(?:\?([^#]*))?(?:#.*)?$'"


def _host_sql(url: str) -> str:
    authority = f"regexp_extract(regexp_extract(trim({url}), {_URL_RE_SQL}, 2), '([^@]*)$', 1)"
    hostname = f"CASE WHEN starts_with({authority}, '[') THEN {authority} ELSE split_part({authority}, ':', 1) END"
    return _normalize_host_sql(hostname)


def _normalize_host_sql(host: str) -> str:
    h = f"rtrim(lower(trim({host})), '.')"
    return (f"CASE WHEN starts_with({h}, '[') AND contains({h}, ']') THEN regexp_extract({h}, '^\\[([^\\]]*)\\]', 1) "
            f"ELSE split_part({h}, ':', 1) END")


def _path_sql(url: str) -> str:
    path = f"regexp_extract(trim({url}), {_URL_RE_SQL}, 3)"
    return f"left(CASE WHEN {path} = '' THEN '/' ELSE {path} END, 2048)"


AUTOMATION_ASSESS_SQL = _OK_REQUESTS_SQL + """
, a AS (
  SELECT request_id, concat_ws(',',
           CASE WHEN json_type(body, '$.automation.webdriver') = 'BOOLEAN'
                 AND json_extract_string(body, '$.automation.webdriver') = 'true' THEN 'webdriver' END,
           CASE WHEN regexp_matches(lower(coalesce(user_agent, '')),
                  'headlesschrome|phantomjs|slimerjs|playwright|puppeteer|selenium|cypress')
                THEN 'headless_user_agent' END) AS reasons
  FROM ok WHERE collector = 'browser'
)
SELECT request_id, CASE WHEN reasons <> '' THEN 100 ELSE 0 END::INT AS score, reasons FROM a
"""

SANITIZE_REFERRER_SQL = _OK_REQUESTS_SQL + """
, x AS (SELECT request_id, coalesce(json_extract_string(body, '$.referrer'), '') AS ref FROM ok WHERE collector = 'browser')
SELECT request_id,
       CASE WHEN ref = '' THEN '' ELSE left(""" + _host_sql("ref") + """, 255) END AS referrer_domain,
       CASE WHEN ref = '' THEN '' ELSE """ + _path_sql("ref") + """ END AS referrer_path
FROM x
"""


def _utm_sql(name: str) -> str:
    return f"""coalesce(left(list_filter(list_transform(string_split(regexp_extract(trim(url), {_URL_RE_SQL}, 4), '&'),
        lambda p: {{'k': url_decode(replace(split_part(p, '=', 1), '+', ' ')),
                   'v': CASE WHEN contains(p, '=') THEN url_decode(replace(p[strpos(p, '=') + 1:], '+', ' ')) END}}),
        lambda e: e.k = '{name}' AND e.v IS NOT NULL AND e.v <> '')[1].v, 255), '') AS {name}"""


SANITIZE_PAGE_URL_SQL = _OK_REQUESTS_SQL + """
, x AS (SELECT request_id, json_extract_string(body, '$.url') AS url FROM ok WHERE collector = 'browser')
SELECT request_id, """ + _host_sql("url") + """ AS host, """ + _path_sql("url") + """ AS path,
       """ + ",\n       ".join(_utm_sql(n) for n in ["utm_source", "utm_medium", "utm_campaign", "utm_term",
                                                       "utm_content"]) + """
FROM x
"""


def _allowed_sql(host: str, patterns: str) -> str:
    norm = _normalize_host_sql("p")
    return (f"({host} <> '' AND coalesce(list_bool_or(list_transform({patterns}, lambda p: CASE "
            f"WHEN starts_with({norm}, '*.') THEN ends_with({host}, {norm}[2:]) AND {host} <> {norm}[3:] "
            f"ELSE {host} = {norm} END)), false))")


DOMAIN_ALLOW_SQL = """
WITH x AS (
  SELECT r.request_id, s.allowed_domains AS pats,
         CASE WHEN lower(regexp_extract(trim(r.origin), """ + _URL_RE_SQL + """, 1)) IN ('http', 'https')
              THEN """ + _host_sql("r.origin") + """ ELSE '' END AS origin_host,
         CASE WHEN json_valid(r.body) AND json_type(r.body) = 'OBJECT'
              THEN coalesce(""" + _host_sql("json_extract_string(r.body, '$.url')") + """, '') ELSE '' END AS page_host
  FROM collector_requests r JOIN tracked_sites s ON s.public_key = r.site_key AND s.is_active
  WHERE r.collector = 'browser'
)
SELECT request_id, """ + _allowed_sql("origin_host", "pats") + """ AS origin_ok,
       """ + _allowed_sql("page_host", "pats") + """ AS page_ok
FROM x
"""


# DuckDB statement of the crawler-hit ingest outcomes (rule order: oversize, bad_payload, unknown_site,
# url_not_allowed, unrecognized, naive_timestamp, outside_window).
INGEST_CRAWLER_HITS_SQL = "WITH p AS (" + PAYLOAD_PARSE_SQL + """),
rules(pos, token, provider, category) AS (VALUES """ + RULES_VALUES_SQL + """),
b AS (
  SELECT r.request_id, r.received_at, r.body, p.status, s.site_id, s.allowed_domains AS pats,
         CASE WHEN p.status = 'ok' THEN json_extract_string(r.body, '$.url') END AS url,
         CASE WHEN p.status = 'ok' THEN lower(json_extract_string(r.body, '$.user_agent')) END AS ua,
         CASE WHEN p.status = 'ok' AND json_type(r.body, '$.timestamp') = 'VARCHAR'
              THEN json_extract_string(r.body, '$.timestamp') END AS ts
  FROM collector_requests r JOIN p USING (request_id)
  LEFT JOIN tracked_sites s ON s.bot_key = r.site_key AND s.is_active
  WHERE r.collector = 'bot'
), m AS (
  SELECT b.request_id, arg_max(u.provider, (len(u.token), -u.pos)) AS provider,
         arg_max(u.token, (len(u.token), -u.pos)) AS crawler, arg_max(u.category, (len(u.token), -u.pos)) AS category
  FROM b JOIN rules u ON b.ua <> '' AND contains(b.ua, lower(u.token)) GROUP BY b.request_id
), j AS (
  SELECT b.*, m.provider, m.crawler, m.category,
         CASE WHEN b.ts IS NULL THEN b.received_at ELSE try_cast(b.ts AS TIMESTAMPTZ) END AS occurred,
         b.ts IS NOT NULL AND NOT regexp_matches(b.ts, '([Zz]|[+-]\\d{2}(:?\\d{2})?)$') AS naive
  FROM b LEFT JOIN m USING (request_id)
), r AS (
  SELECT *, CASE
    WHEN status = 'oversize' THEN 'oversize'
    WHEN status <> 'ok' THEN 'bad_payload'
    WHEN site_id IS NULL THEN 'unknown_site'
    WHEN NOT """ + _allowed_sql(_host_sql("url"), "pats") + """ THEN 'url_not_allowed'
    WHEN crawler IS NULL THEN '~unrecognized'
    WHEN naive THEN 'naive_timestamp'
    WHEN occurred < received_at - INTERVAL 7 DAY OR occurred > received_at + INTERVAL 5 MINUTE THEN 'outside_window'
    ELSE '' END AS reason
  FROM j
)
SELECT request_id,
       CASE WHEN reason = '' THEN 'accepted' WHEN reason = '~unrecognized' THEN 'unrecognized' ELSE 'rejected' END
         AS outcome,
       CASE WHEN reason LIKE '~%' THEN '' ELSE reason END AS reason,
       CASE WHEN reason = '' THEN provider ELSE '' END AS provider,
       CASE WHEN reason = '' THEN crawler ELSE '' END AS crawler,
       CASE WHEN reason = '' THEN category ELSE '' END AS category
FROM r
"""


# DuckDB statement of the metric contract check of custom browser events and server events.
METRIC_CONTRACT_SQL = _OK_REQUESTS_SQL + r"""
, x AS (
  SELECT ok.request_id, ok.collector, s.site_id,
         coalesce(json_extract_string(ok.body, '$.event_name'), '') AS event_name,
         CASE WHEN json_type(ok.body, '$.value') = 'VARCHAR' THEN trim(json_extract_string(ok.body, '$.value'))
              WHEN json_type(ok.body, '$.value') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              THEN json_extract(ok.body, '$.value')::VARCHAR END AS value_text,
         coalesce(json_extract_string(ok.body, '$.unit'), '') AS unit,
         coalesce(json_extract_string(ok.body, '$.actor_id'), '') AS actor
  FROM ok JOIN tracked_sites s ON s.is_active AND (
       (ok.collector = 'browser' AND s.public_key = json_extract_string(ok.body, '$.site_key'))
    OR (ok.collector = 'server' AND s.server_event_key = ok.site_key))
  WHERE ok.collector = 'server' OR (ok.collector = 'browser' AND json_extract_string(ok.body, '$.event_type') = 'custom')
), d AS (
  SELECT x.*, m.aggregation AS def_agg, m.unit AS def_unit,
         EXISTS (SELECT 1 FROM activation_goals g WHERE g.site_id = x.site_id
                 AND x.event_name IN (g.start_event, g.goal_event)) AS is_step,
         try_cast(x.value_text AS DECIMAL(38,10)) AS dec,
         length(regexp_extract(regexp_replace(coalesce(x.value_text, ''), '[eE].*$', ''), '\.(\d*)$', 1))
           - coalesce(try_cast(regexp_extract(coalesce(x.value_text, ''), '[eE]([+-]?\d+)$', 1) AS INT), 0) AS places
  FROM x LEFT JOIN metric_definitions m ON m.site_id = x.site_id AND m.event_name = x.event_name
), r AS (
  SELECT request_id, def_unit, unit, CASE
    WHEN NOT regexp_full_match(event_name, '[a-z0-9][a-z0-9_:-]{0,63}') THEN 'bad_name'
    WHEN def_agg IN ('sum', 'average') AND value_text IS NULL THEN 'value_required'
    WHEN value_text IS NOT NULL AND unit = '' THEN 'unit_required'
    WHEN value_text IS NOT NULL AND (dec IS NULL OR abs(dec) >= 100000000000000 OR places > 6) THEN 'precision'
    WHEN unit <> '' AND value_text IS NULL THEN 'value_required_for_unit'
    WHEN coalesce(def_unit, '') <> '' AND lower(unit) <> lower(def_unit) THEN 'unit_mismatch'
    WHEN collector = 'server' AND actor = '' AND (def_agg = 'unique_actors' OR is_step) THEN 'actor_required'
    ELSE '' END AS reason
  FROM d
)
SELECT request_id, reason = '' AS ok, reason,
       CASE WHEN reason <> '' THEN '' WHEN coalesce(def_unit, '') <> '' THEN def_unit ELSE unit END AS unit
FROM r
"""


def _props_bad_sql(body: str) -> str:
    keys = f"coalesce(json_keys({body}, '$.properties'), [])"
    return (f"(len({keys}) > 10 OR coalesce(list_bool_or(list_transform({keys}, "
            f"lambda k: NOT regexp_full_match(lower(k), '[a-z0-9][a-z0-9_-]{{0,31}}'))), false))")


_TS_SQL = r"""
         CASE WHEN json_type(r.body, '$.timestamp') = 'VARCHAR' THEN json_extract_string(r.body, '$.timestamp') END AS ts
"""
_NAIVE_SQL = r"ts IS NOT NULL AND NOT regexp_matches(ts, '([Zz]|[+-]\d{2}(:?\d{2})?)$')"
_OUTSIDE_SQL = ("occurred < received_at - INTERVAL 7 DAY OR occurred > received_at + INTERVAL 5 MINUTE "
                "OR occurred IS NULL")

# DuckDB statement of the server ingest outcomes: duplicates of an accepted (site, event_id) are
# recognised before the validation rules.
INGEST_SERVER_EVENTS_SQL = "WITH p AS (" + PAYLOAD_PARSE_SQL + "), mc AS (" + METRIC_CONTRACT_SQL + r"""),
b AS (
  SELECT r.request_id, r.received_at, p.status, s.site_id,
         CASE WHEN p.status = 'ok' THEN r.body END AS body
  FROM collector_requests r JOIN p USING (request_id)
  LEFT JOIN tracked_sites s ON s.server_event_key = r.site_key AND s.is_active
  WHERE r.collector = 'server'
), c AS (
  SELECT b.*, json_extract_string(b.body, '$.event_id') AS event_id,
         coalesce(json_extract_string(b.body, '$.path'), '') AS path,""" + _TS_SQL.replace("r.body", "b.body") + r"""
  FROM b
), d AS (
  SELECT c.*, CASE WHEN ts IS NULL THEN received_at ELSE try_cast(ts AS TIMESTAMPTZ) END AS occurred
  FROM c
), e AS (
  SELECT d.*,
    CASE WHEN status = 'oversize' THEN 'oversize' WHEN status <> 'ok' THEN 'bad_payload'
         WHEN site_id IS NULL THEN 'unknown_site' END AS early,
    CASE WHEN """ + _NAIVE_SQL + """ THEN 'naive_timestamp'
         WHEN """ + _OUTSIDE_SQL + """ THEN 'outside_window'
         WHEN coalesce(mc.reason, '') <> '' THEN 'bad_metric'
         WHEN path <> '' AND (NOT starts_with(path, '/') OR contains(path, '?') OR contains(path, '#')
                              OR length(path) > 2048) THEN 'bad_path'
         WHEN """ + _props_bad_sql("d.body") + """ THEN 'bad_properties' END AS late
  FROM d LEFT JOIN mc USING (request_id)
), firsts AS (
  SELECT site_id, event_id, min((received_at, request_id)) AS first FROM e
  WHERE early IS NULL AND late IS NULL GROUP BY site_id, event_id
)
SELECT e.request_id,
  CASE WHEN early IS NOT NULL THEN 'rejected'
       WHEN f.first IS NOT NULL AND (e.received_at, e.request_id) > f.first THEN 'duplicate'
       WHEN late IS NOT NULL THEN 'rejected' ELSE 'accepted' END AS outcome,
  CASE WHEN early IS NOT NULL THEN early
       WHEN f.first IS NOT NULL AND (e.received_at, e.request_id) > f.first THEN ''
       ELSE coalesce(late, '') END AS reason
FROM e LEFT JOIN firsts f ON f.site_id = e.site_id AND f.event_id = e.event_id
"""

# DuckDB statement of the browser ingest outcomes.
INGEST_BROWSER_EVENTS_SQL = "WITH p AS (" + PAYLOAD_PARSE_SQL + "), mc AS (" + METRIC_CONTRACT_SQL + r"""),
b AS (
  SELECT r.request_id, r.received_at, r.origin, r.user_agent, p.status, s.site_id, s.allowed_domains AS pats,
         CASE WHEN p.status = 'ok' THEN r.body END AS body
  FROM collector_requests r JOIN p USING (request_id)
  LEFT JOIN tracked_sites s ON s.is_active AND p.status = 'ok'
       AND s.public_key = json_extract_string(CASE WHEN p.status = 'ok' THEN r.body END, '$.site_key')
  WHERE r.collector = 'browser'
), c AS (
  SELECT b.*, json_extract_string(body, '$.event_type') AS event_type,
         coalesce(json_extract_string(body, '$.event_name'), '') AS event_name,
         json_extract_string(body, '$.url') AS url,
         json_type(body, '$.value') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR') AS has_value,
         coalesce(json_extract_string(body, '$.unit'), '') AS unit,""" + _TS_SQL.replace("r.body", "body") + r"""
  FROM b
), d AS (SELECT c.*, try_cast(ts AS TIMESTAMPTZ) AS occurred FROM c),
e AS (
  SELECT d.request_id, CASE
    WHEN status = 'oversize' THEN 'oversize'
    WHEN status <> 'ok' THEN 'bad_payload'
    WHEN site_id IS NULL THEN 'unknown_site'
    WHEN NOT """ + _allowed_sql(
        "CASE WHEN lower(regexp_extract(trim(origin), " + _URL_RE_SQL + ", 1)) IN ('http', 'https') THEN "
        + _host_sql("origin") + " ELSE '' END", "pats") + """ THEN 'origin_not_allowed'
    WHEN NOT """ + _allowed_sql(_host_sql("url"), "pats") + """ THEN 'url_not_allowed'
    WHEN (event_type = 'custom' AND NOT regexp_full_match(event_name, '[a-z0-9][a-z0-9_:-]{0,63}'))
      OR (event_type = 'pageview' AND event_name <> '') THEN 'bad_event_name'
    WHEN """ + _NAIVE_SQL + """ THEN 'naive_timestamp'
    WHEN """ + _OUTSIDE_SQL + """ THEN 'outside_window'
    WHEN regexp_matches(lower(coalesce(user_agent, '')), '""" + "|".join(
        __import__("re").escape(t.lower()) for t, _, _ in CRAWLER_RULES) + """') THEN '~dropped'
    WHEN """ + _props_bad_sql("body") + """ THEN 'bad_properties'
    WHEN event_type = 'custom' AND coalesce(mc.reason, '') <> '' THEN 'bad_metric'
    WHEN event_type = 'pageview' AND (has_value OR d.unit <> '') THEN 'pageview_value'
    ELSE '' END AS reason
  FROM d LEFT JOIN mc USING (request_id)
)
SELECT request_id,
       CASE WHEN reason = '' THEN 'accepted' WHEN reason = '~dropped' THEN 'dropped' ELSE 'rejected' END AS outcome,
       CASE WHEN reason = '~dropped' THEN '' ELSE reason END AS reason
FROM e
"""
