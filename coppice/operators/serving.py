"""Validate requests against the input signature and score them. Supports both batch and streaming DataFrames."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coppice.functions import payloads
from coppice.functions.sql_text import literal, quoted
from coppice.operators.features import INPUT_NAMES
from coppice.operators.reshape import with_pushdown_barrier
from coppice.operators.scoring import (
    predict_routed_probability,
    make_routed_scorer,
    with_prediction,
)
from coppice.runtime import collect_small, create_local_df
from coppice.sources.registry import Registry, ModelVersion

RESPONSE_COLUMNS = (
    "request_id",
    "endpoint_name",
    "model_version",
    "score_status",
    "prediction",
    "probability",
)


def validate_payloads(
    requests_df: DataFrame, input_names: Sequence[str] = INPUT_NAMES
) -> DataFrame:
    """Parse each payload into one numeric column per input and add `problem`, which is null for valid payloads.

    Otherwise `problem` is 'not_an_object', or 'bad_inputs' with missing or non-numeric inputs listed in `bad_inputs`.
    """
    payload = F.col("payload")
    input_exprs = {name: f"members.{quoted(name)}" for name in input_names}
    checks_sql = ", ".join(
        f"if(abs({input_exprs[name]}) < double('Infinity'), NULL, {literal(name)})"
        for name in input_exprs
    )
    parsed_df = with_pushdown_barrier(
        requests_df, {"members": payloads.parse_with_sentinel(payload, input_names)}
    )
    extracted_df = with_pushdown_barrier(
        parsed_df, {"members": payloads.extract_members(F.col("members"), payload)}
    )
    extracted_df = with_pushdown_barrier(
        extracted_df,
        {"members": payloads.reparse_oversized(F.col("members"), payload, input_names)},
    )
    validated_df = with_pushdown_barrier(
        extracted_df,
        {
            "bad_inputs": F.expr(
                f"if(members IS NULL, NULL, concat_ws(',', {checks_sql}))"
            )
        },
    )
    problem_sql = "CASE WHEN bad_inputs IS NULL THEN 'not_an_object' WHEN bad_inputs != '' THEN 'bad_inputs' END"
    return validated_df.selectExpr(
        "* EXCEPT (members)", *input_exprs.values(), f"{problem_sql} AS problem"
    )


def filter_valid_requests(requests_df: DataFrame) -> DataFrame:
    """Return the valid requests, with the payload replaced by its parsed input columns."""
    return (
        validate_payloads(requests_df)
        .filter("problem IS NULL")
        .drop("payload", "problem", "bad_inputs")
    )


def invalid_requests(requests_df: DataFrame) -> DataFrame:
    """Return deduplicated invalid requests with their validation errors. Only the invalid rows are shuffled."""
    invalid_df = validate_payloads(requests_df).filter("problem IS NOT NULL")
    return invalid_df.select(
        "request_id", "endpoint_name", "caller_id", "problem", "bad_inputs", "payload"
    ).distinct()


class Route(NamedTuple):
    """An endpoint, its configured version number, and the matching registered version, if any."""

    endpoint_name: str
    model_name: str
    model_version: str
    version: ModelVersion | None


def resolve_routes(endpoints_df: DataFrame, registry: Registry) -> list[Route]:
    endpoints = sorted(
        collect_small(
            endpoints_df.select("endpoint_name", "model_name", "model_version")
        )
    )
    return [
        Route(*endpoint, registry.find(endpoint.model_name, endpoint.model_version))
        for endpoint in endpoints
    ]


class Router:
    """Routes requests to forests, which are loaded and broadcast once for reuse across tables or micro-batches."""

    def __init__(self, routes: Sequence[Route], registry: Registry):
        self.routes = routes
        forests = registry.forests(route.version for route in routes)
        self._score = make_routed_scorer(registry.trees.sparkSession, forests)
        version_ids = [route.version and route.version.version_id for route in routes]
        self._table = [
            (*route[:3], version_id if version_id in forests else None)
            for route, version_id in zip(routes, version_ids)
        ]

    def answer(self, requests_df: DataFrame) -> DataFrame:
        """Validate, route and score the requests. See `score_requests`."""
        schema = "endpoint_name string, model_name string, model_version string, version_id bigint"
        routes_df = F.broadcast(
            create_local_df(requests_df.sparkSession, self._table, schema)
        )
        routed_df = validate_payloads(requests_df).join(
            routes_df, "endpoint_name", "left"
        )
        status = F.expr(
            "if(version_id IS NULL, 'no_model', if(problem IS NULL, 'ok', 'bad_payload'))"
        )
        probability = self._score(F.expr("if(problem IS NULL, version_id, NULL)"))
        return with_prediction(
            routed_df.withColumns({"score_status": status, "probability": probability})
        )


def score_requests(
    requests_df: DataFrame, endpoints_df: DataFrame, registry: Registry
) -> DataFrame:
    """Score each request with the model version configured for its endpoint in `endpoints_df`.

    `score_status` is 'no_model' if the version or its trees are missing, otherwise 'bad_payload' or 'ok'. Only 'ok'
    rows have a `prediction` and a `probability`. The routing table is broadcast, so a hot endpoint causes no skew.
    """
    return Router(resolve_routes(endpoints_df, registry), registry).answer(requests_df)


def is_scored() -> Column:
    return F.expr("score_status = 'ok'")


def compute_shadow_scores(
    valid_df: DataFrame, endpoints_df: DataFrame, registry: Registry
) -> DataFrame:
    """Score valid requests with the endpoint's version (`served`) and its model's latest version with trees (`shadow`).

    Requests are excluded if their endpoint has no usable model or already serves the latest version.
    """
    ids_with_trees = {
        row.version_id
        for row in collect_small(registry.trees.select("version_id").distinct())
    }
    versions, routes = [], []
    for endpoint in collect_small(endpoints_df):
        usable_versions = [
            version
            for version in registry.newest_first(endpoint.model_name)
            if version.version_id in ids_with_trees
        ]
        served = registry.find(endpoint.model_name, endpoint.model_version)
        if served in usable_versions[1:]:
            shadow = usable_versions[0]
            versions += [served, shadow]
            version_fields = (
                served.model_version,
                served.version_id,
                shadow.model_version,
                shadow.version_id,
            )
            routes.append((endpoint.endpoint_name, *version_fields))
    schema = "endpoint_name string, served_version string, served bigint, shadow_version string, shadow bigint"
    routed_df = valid_df.join(
        F.broadcast(create_local_df(valid_df.sparkSession, routes, schema)),
        "endpoint_name",
    )
    forests = registry.forests(versions)
    return routed_df.withColumns(
        {
            role: predict_routed_probability(forests, routed_df, F.col(role))
            for role in ("served", "shadow")
        }
    )
