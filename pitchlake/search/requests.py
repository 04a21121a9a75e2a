"""Validate logged search requests and parse their parameters into typed values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    isnotnull,
    isnull,
    lit,
    nullif,
    struct,
    when,
)

from pitchlake.domains import Domain
from pitchlake.functions.columns import evaluate_once
from pitchlake.functions.json_values import (
    allow_duplicate_json_keys,
    is_absent_or_null,
    json_cast,
    json_string,
    parse_object,
)
from pitchlake.operators.joins import join_summary
from pitchlake.search.endpoints import ENDPOINTS, Endpoint, TeamName


def validate_requests(requests: DataFrame, teams: DataFrame) -> DataFrame:
    """Return one row per request, with a ``verdict`` and the sorted names of its ``bad_params``.

    The verdict is 'unknown_endpoint', 'unreadable', 'invalid' or 'valid'. Null and unrecognized
    parameters are ignored; all others must be strings within their domain.
    """
    verdict = (
        when(isnull("offenders"), "unknown_endpoint")
        .when(isnull("members"), "unreadable")
        .when(col("offenders") != "", "invalid")
        .otherwise("valid")
    )
    return _validate_params(requests, ENDPOINTS, teams).select(
        "request_id",
        "endpoint",
        verdict.alias("verdict"),
        nullif("offenders", lit("")).alias("bad_params"),
    )


def parse_valid_requests(
    requests: DataFrame, endpoint: Endpoint, teams: DataFrame | None = None
) -> DataFrame:
    """Return one row per valid request to ``endpoint``; ``teams`` is required to check team names.

    The ``given`` struct holds every parameter, typed and with defaults applied. ``descending``,
    ``first_place`` and ``last_place`` define the requested sort direction and result range.
    """

    def parse_param(name: str, domain: Domain) -> Column:
        parsed = domain.parse(json_cast(col("members")[name], "string"))
        return coalesce(parsed, lit(endpoint.defaults.get(name))).alias(name)

    limit = col("given.limit").cast("bigint")
    offset = (
        (col("given.page") - 1) * limit if endpoint.paged else lit(0).cast("bigint")
    )
    return (
        _validate_params(
            requests.filter(col("endpoint") == endpoint.name), [endpoint], teams
        )
        .filter(isnotnull("members") & (col("offenders") == ""))
        .withColumn(
            "given", struct(*(parse_param(*item) for item in endpoint.domains.items()))
        )
        .select(
            "request_id",
            "given",
            (col("given.order") == "DESC").alias("descending"),
            (offset + 1).alias("first_place"),
            (offset + limit).alias("last_place"),
        )
    )


def _validate_params(
    requests: DataFrame, endpoints: Sequence[Endpoint], teams: DataFrame | None
) -> DataFrame:
    """Deduplicate requests; add parsed params (``members``) and invalid names (``offenders``)."""
    domains = {
        name: domain
        for endpoint in endpoints
        for name, domain in endpoint.domains.items()
    }
    fields_ddl = ", ".join(f"`{name}`: variant" for name in domains)
    allow_duplicate_json_keys(requests.sparkSession)
    parsed_params = parse_object(coalesce("params", lit("{}")), f"struct<{fields_ddl}>")
    df = (
        requests.select("request_id", "endpoint", "params")
        .distinct()
        .withColumn("members", evaluate_once(parsed_params))
    )
    for name, domain in domains.items():
        if isinstance(domain, TeamName):
            known_teams = teams.selectExpr(
                f"team_name AS {name}", f"true AS {name}_known"
            ).dropna()
            df = df.withColumn(name, json_string(col("members")[name]))
            df = join_summary(df, known_teams.distinct(), [name], "left")

    def list_invalid_params(endpoint: Endpoint) -> Column:
        names = (_name_if_invalid(*item) for item in sorted(endpoint.domains.items()))
        return when(col("endpoint") == endpoint.name, concat_ws(",", *names))

    return df.withColumn("offenders", coalesce(*map(list_invalid_params, endpoints)))


def _name_if_invalid(name: str, domain: Domain) -> Column:
    value = col("members")[name]
    if isinstance(domain, TeamName):
        is_valid = col(f"{name}_known")
    else:
        is_valid = domain.contains(domain.parse(json_string(value)))
    return when(is_absent_or_null(value) | is_valid, None).otherwise(name)
