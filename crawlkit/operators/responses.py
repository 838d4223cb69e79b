"""Response tables: decoding raw bodies, classifying API responses, request headers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crawlkit.functions.payloads import gunzip_lenient, login_json_facts, redact_tokens
from crawlkit.functions.urls import origin

DEFAULT_USER_AGENT = "crawlkit/0.1 (+batch crawl analytics)"

# Default request headers sent with every fetch. Only gzip is advertised,
# since gzip is the only content encoding the decoder handles.
DEFAULT_HEADERS = {
    "Accept": "text/html,application/xhtml+xml,application/xml;q=0.9,image/webp,*/*;q=0.8",
    "Accept-Language": "en-US,en;q=0.5",
    "Accept-Encoding": "gzip",
    "Connection": "keep-alive",
    "Upgrade-Insecure-Requests": "1",
    "Cache-Control": "max-age=0",
}

_DECODED = T.StructType(
    [
        T.StructField("decoded", T.BinaryType()),
        T.StructField("had_gzip_header", T.BooleanType()),
        T.StructField("truncated", T.BooleanType()),
    ]
)


@F.pandas_udf(_DECODED)
def _gunzipped(bodies):
    import pandas as pd

    rows = [(None, False, False) if body is None else gunzip_lenient(bytes(body)) for body in bodies]
    return pd.DataFrame(rows, columns=_DECODED.fieldNames())


def decoded_bodies(responses: DataFrame) -> DataFrame:
    """Add ``decoded``, ``had_gzip_header`` and ``truncated`` to a raw response table.

    The table is read once. Only bodies whose ``content_encoding`` equals
    'gzip' ignoring case cross to Python, as nulls take the others' places.
    """
    declared = F.coalesce(F.lower("content_encoding") == "gzip", F.lit(False))
    to_decode = F.col("_gzip_declared") & F.col("body").isNotNull()
    rows = responses.withColumn("_gzip_declared", declared).withColumn("_d", _gunzipped(F.when(to_decode, F.col("body"))))
    return rows.withColumns(
        {
            "decoded": F.when(to_decode, F.col("_d.decoded")).otherwise(F.col("body")),
            "had_gzip_header": F.col("_d.had_gzip_header"),
            "truncated": F.col("_d.truncated"),
        }
    ).drop("_d")


def decode_responses(responses: DataFrame) -> DataFrame:
    """Page bodies from raw responses: gunzip when declared gzip, else pass through."""
    return decoded_bodies(responses).select(
        "response_id",
        "url",
        "status",
        F.col("decoded").alias("body"),
        F.coalesce(F.octet_length("decoded"), F.lit(0)).cast("long").alias("n_bytes"),
        F.make_valid_utf8(F.col("decoded").cast("string")).alias("html"),
    )


def encoding_report(responses: DataFrame) -> DataFrame:
    """Per declared encoding: responses, raw and decoded bytes, fake and truncated gzip bodies."""
    d = decoded_bodies(responses)
    return d.groupBy("content_encoding").agg(
        F.count(F.lit(1)).alias("responses"),
        F.coalesce(F.sum(F.octet_length("body")), F.lit(0)).cast("long").alias("raw_bytes"),
        F.coalesce(F.sum(F.octet_length("decoded")), F.lit(0)).cast("long").alias("decoded_bytes"),
        F.count_if(F.col("_gzip_declared") & F.col("body").isNotNull() & ~F.col("had_gzip_header")).alias("not_gzip"),
        F.count_if(F.col("truncated")).alias("truncated"),
    )


_LOGIN_FACTS = T.StructType(
    [
        T.StructField("is_object", T.BooleanType()),
        T.StructField("status_value", T.StringType()),
        T.StructField("has_token_key", T.BooleanType()),
        T.StructField("has_user_key", T.BooleanType()),
    ]
)


@F.pandas_udf(_LOGIN_FACTS)
def _login_facts(bodies):
    import pandas as pd

    rows = [login_json_facts(b) for b in bodies]
    return pd.DataFrame(rows, columns=["is_object", "status_value", "has_token_key", "has_user_key"])


def classify_logins(api_log: DataFrame) -> DataFrame:
    """Outcome of each response under the login rules; the first matching rule wins.

    status_ok: a JSON object whose ``status`` is exactly "success" or "ok";
    token: an object with a ``token`` key (even null); user: an object with a
    ``user`` key; http_200: any other 200; rejected: 400, 401 or 422;
    unexpected: anything else. Only 200 and 201 bodies are parsed.
    """
    log = api_log.dropDuplicates(["request_id"])
    # Only 200 and 201 bodies cross to Python; other rows pass a null, since a
    # UDF under when() would still be evaluated on every row.
    parse = F.col("status").isin(200, 201) & F.col("body").isNotNull()
    facts = F.when(parse, _login_facts(F.when(parse, F.col("body"))))
    rows = log.withColumn("_f", facts)
    obj = F.coalesce(F.col("_f.is_object"), F.lit(False))
    outcome = (
        F.when(obj & F.col("_f.status_value").isin("success", "ok"), F.lit("status_ok"))
        .when(obj & F.col("_f.has_token_key"), F.lit("token"))
        .when(obj & F.col("_f.has_user_key"), F.lit("user"))
        .when(F.col("status") == 200, F.lit("http_200"))
        .when(F.col("status").isin(400, 401, 422), F.lit("rejected"))
        .otherwise(F.lit("unexpected"))
    )
    return (
        rows.withColumn("outcome", outcome)
        .withColumn("success", F.col("outcome").isin("status_ok", "token", "user", "http_200"))
        .withColumn(
            "has_token",
            F.col("outcome").isin("status_ok", "token") & F.coalesce(F.col("_f.has_token_key"), F.lit(False)),
        )
        .drop("_f")
    )


def body_preview(body: Column, category: Column, preview_bytes: int = 200) -> Column:
    """A byte-limited preview of successful bodies, and unexpected ones whole.

    A preview longer than ``preview_bytes`` is cut at that many UTF-8 bytes
    and gets '...'; a character split by the cut becomes U+FFFD.
    """
    raw = F.encode(body, "UTF-8")
    cut = F.concat(F.make_valid_utf8(F.substring(raw, 1, preview_bytes).cast("string")), F.lit("..."))
    short = F.when(F.octet_length(body) > preview_bytes, cut).otherwise(body)
    return F.when(category == "ok", short).when(category == "unexpected", body)


def triage_responses(api_log: DataFrame, preview_bytes: int = 200) -> DataFrame:
    """Category and size of each response, and a preview of its body."""
    s = F.col("status")
    category = (
        F.when(s == 200, F.lit("ok"))
        .when(s.isin(401, 403), F.lit("auth_required"))
        .when(s == 404, F.lit("not_found"))
        .otherwise(F.lit("unexpected"))
    )
    return (
        api_log.dropDuplicates(["request_id"])
        .withColumn("category", category)
        .withColumn("n_bytes", F.coalesce(F.octet_length("body"), F.lit(0)).cast("long"))
        .withColumn("preview", body_preview(F.col("body"), F.col("category"), preview_bytes))
    )


@F.pandas_udf(T.StringType())
def _redacted(bodies):
    return bodies.map(redact_tokens, na_action="ignore")


def without_tokens(body: Column) -> Column:
    """A body with its token values redacted; only those that name a token cross to Python."""
    named = F.coalesce(F.lower(body).contains("token"), F.lit(False))
    return F.when(named, _redacted(F.when(named, body))).otherwise(body)


def api_endpoint_health(api_log: DataFrame) -> DataFrame:
    """Per endpoint and UTC hour: requests, response categories and the share of failed logins."""
    classified = triage_responses(classify_logins(api_log))
    return classified.groupBy("endpoint", F.date_trunc("hour", "ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("category") == "ok").alias("ok"),
        F.count_if(F.col("category") == "auth_required").alias("auth_required"),
        F.count_if(F.col("category") == "not_found").alias("not_found"),
        F.count_if(F.col("category") == "unexpected").alias("unexpected"),
        (F.count_if(~F.col("success")) / F.count(F.lit(1))).alias("failed_share"),
    )


def with_request_headers(urls: DataFrame, site_tokens: DataFrame, user_agent: str = DEFAULT_USER_AGENT) -> DataFrame:
    """Add ``origin``, ``headers``, ``has_token`` and the token's ``expires_at`` to a URL table.

    The token table is joined on the exact origin string. Only tokens that
    are not null and not empty count; expired tokens still count. The token
    table holds one row per site, so the join is planned as a broadcast by
    its measured size.
    """
    tokens = site_tokens.where(F.col("token").isNotNull() & (F.col("token") != "")).select(
        F.col("origin").alias("_origin"), F.col("token").alias("_token"), "expires_at"
    )
    defaults = {"User-Agent": user_agent, **DEFAULT_HEADERS}
    base = F.create_map(*[x for k, v in defaults.items() for x in (F.lit(k), F.lit(v))])
    rows = urls.withColumn("origin", origin("url")).join(tokens, F.col("origin") == F.col("_origin"), "left")
    has_token = F.col("_token").isNotNull()
    auth = F.create_map(F.lit("Authorization"), F.concat(F.lit("Bearer "), F.col("_token")))
    return (
        rows.withColumn("headers", F.when(has_token, F.map_concat(base, auth)).otherwise(base))
        .withColumn("has_token", has_token)
        .drop("_origin", "_token")
    )


def build_requests(start_urls: DataFrame, site_tokens: DataFrame, user_agent: str = DEFAULT_USER_AGENT) -> DataFrame:
    """Request headers per seed row; a bearer token is added where the URL's origin has one."""
    return with_request_headers(start_urls, site_tokens, user_agent).select(
        "start_id", "list_id", "url", "origin", "headers", "has_token", "expires_at"
    )


def token_coverage(start_urls: DataFrame, site_tokens: DataFrame, period_end: dt.datetime) -> DataFrame:
    """Per seed list: seeds, seeds requested with a token, and how many of those tokens have expired."""
    req = build_requests(start_urls, site_tokens)
    return req.groupBy("list_id").agg(
        F.count(F.lit(1)).alias("seeds"),
        F.count_if(F.col("has_token")).alias("with_token"),
        F.count_if(F.col("has_token") & (F.col("expires_at") < F.lit(period_end))).alias("expired"),
    )
