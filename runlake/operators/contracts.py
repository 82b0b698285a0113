"""The canonical run payload and its contract checks.

The payload nests parameters, performance, quality and execution facts of one run, with
the defaults extraction uses for absent keys.  An explicit JSON null or an uncastable value
in a numeric field it reads (other than ``dt``) makes extraction fail for that run only.

The contract is checked on a Variant document, so the same Column checks validate payloads
built here and payload files read from storage.  Only the keywords the contract uses are
needed: required keys, JSON types (an integral float counts as an integer, a boolean is not
a number) and nested objects.
"""

from __future__ import annotations

import datetime as _dt
import json

import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from runlake.functions import json_values as J
from runlake.functions.bind import let
from runlake.schemas import METRIC_NAMES, STABILITY_LIMIT
from runlake.sources.run_docs import parsed_folders, present_or_default_run_id

PAYLOAD_SECTIONS = ["parameter_set", "performance_metrics", "quality_metrics", "execution_metrics"]

# The payload contract: per section, (key, JSON type, required) in contract order.
CONTRACT = [
    ("run_id", "string", True, None),
    ("parameter_set", "object", True, [
        ("alpha", "number", True), ("nx", "integer", True), ("dt", "number_or_null", False),
        ("L", "number", False), ("t_max", "number", False),
    ]),
    ("performance_metrics", "object", True, [
        ("max_temperature", "number", True), ("min_temperature", "number", False),
        ("mean_temperature", "number", True), ("energy_like_metric", "number", False),
        ("stability_ratio", "number", True),
    ]),
    ("quality_metrics", "object", True, [
        ("converged", "boolean", True), ("steps", "integer", True), ("dx", "number", False),
    ]),
    ("execution_metrics", "object", True, [
        ("timestamp", "string", True), ("runtime_ms", "number", False), ("platform", "string", True),
        ("git_commit", "string_or_null", False),
    ]),
]


# Numeric metadata the payload reads: (key, Python cast, default when the key is absent).
META_NUMBERS = [("alpha", "flt", 0.0), ("nx", "int", 0), ("L", "flt", 1.0), ("t_max", "flt", 0.5),
                ("actual_dt", "flt", 0.0), ("steps", "int", 0), ("duration_ms", "flt", 0.0)]


def _read_fields(folders: DataFrame) -> DataFrame:
    """Stage 1: every value the payload needs, read once from the parsed documents.

    Each numeric field gives its cast value and whether the key is present; reading each field
    exactly once keeps generated code small and lets later stages refer to plain columns.
    """
    m, r = F.col("meta_doc"), F.col("metrics_doc")
    cols = {}
    for key, part, _ in META_NUMBERS:
        cols[f"m_{key}"] = J.field(m, key, part)
        cols[f"has_m_{key}"] = J.present(m, key)
    cols["m_dt"] = J.field(m, "dt", "flt")
    cols["m_dt_kind"] = J.field(m, "dt", "kind")
    for name in METRIC_NAMES:
        cols[f"r_{name}"] = J.field(r, name, "flt")
        cols[f"has_r_{name}"] = J.present(r, name)
    cols["has_created_at"] = J.present(m, "created_at")
    cols["created_at_text"] = J.field(m, "created_at", "text")
    cols["has_platform"] = J.present(m, "platform")
    cols["platform_text"] = J.field(m, "platform", "text")
    cols["git_commit"] = J.field(m, "git_commit_hash", "text")
    cols["run_id"] = present_or_default_run_id(m, F.col("dir_name"))
    keep = ["run_dir", "root", "dir_name", "meta_ok", "metrics_ok", "meta_error", "metrics_error"]
    return folders.select(*keep, *[c.alias(n) for n, c in cols.items()])


def _value(prefix: str, key: str, default) -> tuple[Column, Column]:
    """(value with the default for an absent key, failed: present but null or uncastable)."""
    v, has = F.col(f"{prefix}_{key}"), F.col(f"has_{prefix}_{key}")
    lit = F.lit(default).cast("bigint") if isinstance(default, int) else F.lit(float(default))
    return F.when(has, v).otherwise(lit), has & v.isNull()


def canonical_payload(folders: DataFrame, clock: str | None = None) -> DataFrame:
    """Payload columns for parsed folders holding both artifacts.

    ``clock`` is the ISO time used when metadata has no ``created_at``.
    """
    now = clock or _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None).isoformat()
    fields = _read_fields(folders)
    values, checks = {}, []
    for key, _, default in META_NUMBERS:
        values[key], err = _value("m", key, default)
        checks.append((f"metadata.{key}", err))
    dt_given = F.col("m_dt_kind").isNotNull() & (F.col("m_dt_kind") != "null")
    values["dt"] = F.when(dt_given, F.col("m_dt")).otherwise(values["actual_dt"])
    dt_err = F.when(dt_given, F.col("m_dt").isNull()).otherwise(checks[4][1])
    for name in METRIC_NAMES:
        values[name], err = _value("r", name, 0.0)
        checks.append((f"metrics.{name}", err))
    order = ["metadata.alpha", "metadata.nx", "metadata.dt", "metadata.L", "metadata.t_max",
             *[f"metrics.{n}" for n in METRIC_NAMES], "metadata.steps", "metadata.duration_ms"]
    by_name = dict(checks)
    by_name["metadata.dt"] = dt_err
    extraction_error = F.coalesce(*[F.when(by_name[n], F.lit(f"{n}: null or not a number")) for n in order])
    error = (
        F.when(~F.col("meta_ok"), F.concat(F.lit("metadata.json: "), F.col("meta_error")))
        .when(~F.col("metrics_ok"), F.concat(F.lit("metrics.json: "), F.col("metrics_error")))
        .otherwise(extraction_error)
    )
    staged = fields.select(
        "run_dir", "root", "dir_name", "run_id", "git_commit",
        *[values[k].alias(f"v_{k}") for k in ["alpha", "nx", "L", "t_max", "dt", "steps", "duration_ms",
                                             *METRIC_NAMES]],
        F.when(F.col("has_created_at"), F.col("created_at_text")).otherwise(F.lit(now)).alias("v_timestamp"),
        F.when(F.col("has_platform"), F.col("platform_text")).otherwise(F.lit("unknown")).alias("v_platform"),
        error.alias("error"),
    )
    v = {c[2:]: F.col(c) for c in staged.columns if c.startswith("v_")}
    ratio = v["stability_ratio"]
    converged = ~F.isnan(ratio) & (ratio <= STABILITY_LIMIT)
    dx = F.when(v["nx"] > 1, v["L"] / (v["nx"] - 1).cast("double")).otherwise(F.lit(0.0))
    sections = {
        "parameter_set": F.struct(*[v[k].alias(k) for k in ["alpha", "nx", "dt", "L", "t_max"]]),
        "performance_metrics": F.struct(*[v[n].alias(n) for n in METRIC_NAMES]),
        "quality_metrics": F.struct(converged.alias("converged"), v["steps"].alias("steps"), dx.alias("dx")),
        "execution_metrics": F.struct(v["timestamp"].alias("timestamp"), v["duration_ms"].alias("runtime_ms"),
                                      v["platform"].alias("platform"), F.col("git_commit").alias("git_commit")),
    }
    ok = F.col("error").isNull()
    flat = [c for c in staged.columns if c.startswith("v_")]
    return staged.select(
        "run_dir", "root", "dir_name", "run_id",
        *[F.when(ok, c).alias(n) for n, c in sections.items()],
        "error", *flat,
    )


def canonical_metrics(run_docs: DataFrame, clock: str | None = None) -> DataFrame:
    """The canonical payload of every folder (all roots) with both current JSON artifacts."""
    folders = parsed_folders(run_docs).filter(F.col("has_metadata") & F.col("has_metrics"))
    return canonical_payload(folders, clock)


def payload_variant(payload: DataFrame) -> Column:
    """The payload as one Variant object (doubles kept, NaN included)."""
    return F.to_variant_object(F.struct("run_id", *PAYLOAD_SECTIONS))


def payload_json(payload: DataFrame) -> Column:
    """Compact payload JSON with keys in contract order; JSON nulls are kept."""
    doubles = {f.name for s in PAYLOAD_SECTIONS for f in payload.schema[s].dataType if f.dataType.typeName() == "double"}
    return J.struct_json(F.struct("run_id", *PAYLOAD_SECTIONS), sorted(doubles))


def json_type(v: Column) -> Column:
    """Contract type of a variant: integer (integral numbers, 10.0 included), number, string,
    boolean, null, object or array."""
    k = J.kind(v)
    d = F.try_variant_get(v, "$", "double")
    integral = ~F.isnan(d) & (F.abs(d) != float("inf")) & (d == F.floor(d))
    return (F.when(k == "int", F.lit("integer")).when((k == "float") & integral, F.lit("integer"))
            .when(k == "float", F.lit("number")).when(k == "bool", F.lit("boolean")).otherwise(k))


def _types_of(doc: Column, path: str) -> Column:
    obj = F.try_variant_get(doc, path, "map<string,variant>")
    return F.transform_values(obj, lambda k, v: json_type(v))


def with_contract_types(df: DataFrame, doc_col: str = "doc") -> DataFrame:
    """Adds the contract type maps of the document and of each of its sections."""
    doc = F.col(doc_col)
    out = df.withColumn("_t_top", _types_of(doc, "$"))
    for key, _, _, children in CONTRACT:
        if children:
            out = out.withColumn(f"_t_{key}", _types_of(doc, f"$.{key}"))
    return out


_ACCEPTS = {
    "string": ["string"], "number": ["integer", "number"], "integer": ["integer"], "boolean": ["boolean"],
    "object": ["object"], "number_or_null": ["integer", "number", "null"], "string_or_null": ["string", "null"],
}


def _contract_failures() -> list[tuple[str, Column]]:
    """Key paths in contract order, each with the condition under which it is missing or mistyped."""
    failures = []
    top = F.col("_t_top")
    for key, expected, required, children in CONTRACT:
        t = top.getItem(key)
        if required:
            failures.append((key, t.isNull()))
        failures.append((key, t.isNotNull() & ~t.isin(*_ACCEPTS[expected])))
        for child, ctype, creq in children or []:
            c = F.col(f"_t_{key}").getItem(child)
            section_ok = t == "object"
            if creq:
                failures.append((f"{key}.{child}", section_ok & c.isNull()))
            failures.append((f"{key}.{child}", section_ok & c.isNotNull() & ~c.isin(*_ACCEPTS[ctype])))
    return failures


def contract_error_from_types() -> Column:
    """The first failing key path (contract order), NULL when the document passes."""
    first = F.coalesce(*[F.when(cond, F.lit(path)) for path, cond in _contract_failures()])
    return F.when(F.col("_t_top").isNull(), F.lit("$")).otherwise(first)


def check_payload_texts(files: DataFrame, text_col: str = "content") -> DataFrame:
    """Adds ``status`` (unreadable, bad_contract, bad_rules or valid) and ``errors`` to payload files of any origin.

    ``errors`` are all key paths that are missing or mistyped, in text order, or else the codes of the
    broken rules.  A text that is not a JSON object is unreadable.  Of a repeated key the last value
    counts, and a bare NaN is a number.
    """
    @F.pandas_udf("string")
    def settled(texts: pd.Series) -> pd.Series:
        """The object with each key once; null for anything else."""
        def read(text: str | None) -> str | None:
            try:
                found = json.loads(text or "")
            except (ValueError, RecursionError):
                return None
            return json.dumps(found) if isinstance(found, dict) else None

        return texts.map(read).astype(object)

    parsed = files.withColumn("_text", settled(F.col(text_col)))
    # As the value of a key, since only documents read into a map may hold NaN.
    doc = F.from_json(F.concat(F.lit('{"d":'), "_text", F.lit("}")), J.OBJECT_MAP)["d"]
    typed = with_contract_types(parsed.withColumn("_doc", doc), "_doc")
    paths = F.array_sort(F.array_distinct(F.array_compact(F.array(*[F.when(cond, F.lit(path)) for path, cond in _contract_failures()]))))
    checked = typed.withColumns({"_paths": paths, "_codes": rule_errors(F.col("_doc"))})
    none = F.array().cast("array<string>")
    status = (F.when(F.col("_text").isNull(), "unreadable").when(F.size("_paths") > 0, "bad_contract")
              .when(F.size("_codes") > 0, "bad_rules").otherwise("valid"))
    return checked.withColumn("status", status).select(*files.columns, "status", F.when(F.col("status") == "bad_contract", F.col("_paths"))
                                                       .when(F.col("status") == "bad_rules", F.col("_codes")).otherwise(none).alias("errors"))


def _drop_types(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in df.columns if c.startswith("_t_")])


def validate_contract(docs: DataFrame, doc_col: str = "doc") -> DataFrame:
    """Adds ``ok`` and ``error`` (first failing key path) for a Variant payload column."""
    typed = with_contract_types(docs, doc_col).withColumn("error", contract_error_from_types())
    return _drop_types(typed).withColumn("ok", F.col("error").isNull())


def rule_errors(doc: Column) -> Column:
    """Ordered rule codes of a contract-valid payload; comparisons with NaN are false."""
    def num(path: str) -> Column:
        return F.try_variant_get(doc, f"$.{path}", "double")

    def lt(a: Column, b: Column) -> Column:
        return ~F.isnan(a) & ~F.isnan(b) & (a < b)

    mx, mn = num("performance_metrics.max_temperature"), num("performance_metrics.min_temperature")
    ratio = num("performance_metrics.stability_ratio")
    energy = num("performance_metrics.energy_like_metric")
    steps = num("quality_metrics.steps")
    converged = F.coalesce(F.try_variant_get(doc, "$.quality_metrics.converged", "boolean"), F.lit(True))
    has_min = F.try_variant_get(doc, "$.performance_metrics.min_temperature", "variant").isNotNull()
    has_energy = F.try_variant_get(doc, "$.performance_metrics.energy_like_metric", "variant").isNotNull()
    codes = F.array(
        F.when(~has_min, F.lit("min_missing")).when(lt(mx, mn), F.lit("max_below_min")),
        F.when(lt(F.lit(STABILITY_LIMIT), ratio) & converged, F.lit("converged_but_unstable")),
        F.when(lt(steps, F.lit(0.0)), F.lit("negative_steps")),
        F.when(~has_energy, F.lit("energy_missing")).when(lt(energy, F.lit(0.0)), F.lit("negative_energy")),
    )
    return F.array_compact(codes)


def validate_rules(docs: DataFrame, doc_col: str = "doc") -> DataFrame:
    errs = rule_errors(F.col(doc_col))
    return docs.withColumn("errors", errs).withColumn("valid", F.size("errors") == 0)


# Payload values that may be missing after a successful extraction, with their key paths in
# contract order; every other value has a typed default.
NULLABLE_REQUIRED = [("run_id", "run_id"), ("execution_metrics.timestamp", "v_timestamp"),
                     ("execution_metrics.platform", "v_platform")]


def payload_contract_error(v) -> Column:
    """Contract check of payloads built by ``canonical_payload``, on its flat values.

    The struct schema already fixes every JSON type, so only required values that can be
    missing (JSON null) need a check; the first failing key path is returned.  ``v`` maps a
    flat column name to its value.
    """
    return F.coalesce(*[F.when(v(c).isNull(), F.lit(path)) for path, c in NULLABLE_REQUIRED])


def payload_rule_errors(v) -> Column:
    """Ordered rule codes of a payload's flat values; comparisons with NaN are false."""
    def lt(a: Column, b: Column) -> Column:
        return ~F.isnan(a) & ~F.isnan(b) & (a < b)

    mx, mn = v("v_max_temperature"), v("v_min_temperature")
    ratio, energy = v("v_stability_ratio"), v("v_energy_like_metric")
    converged = ~F.isnan(ratio) & (ratio <= STABILITY_LIMIT)
    codes = F.array(
        F.when(mn.isNull(), F.lit("min_missing")).when(lt(mx, mn), F.lit("max_below_min")),
        F.when(lt(F.lit(STABILITY_LIMIT), ratio) & F.coalesce(converged, F.lit(True)),
               F.lit("converged_but_unstable")),
        F.when(v("v_steps") < 0, F.lit("negative_steps")),
        F.when(energy.isNull(), F.lit("energy_missing")).when(lt(energy, F.lit(0.0)), F.lit("negative_energy")),
    )
    return F.array_compact(codes)


CHECKED_VALUES = ["error", "run_id", "v_timestamp", "v_platform", "v_max_temperature", "v_min_temperature",
                  "v_stability_ratio", "v_energy_like_metric", "v_steps"]


def _outcome(p: Column) -> Column:
    v = p.getField
    contract = F.when(v("error").isNull(), payload_contract_error(v))
    rules = F.when(v("error").isNull() & contract.isNull(), payload_rule_errors(v))
    errors = (F.when(v("error").isNotNull(), F.array(v("error")))
              .when(contract.isNotNull(), F.array(contract)).otherwise(rules))
    status = (F.when(v("error").isNotNull(), F.lit("extract_failed"))
              .when(F.size(errors) > 0, F.lit("invalid")).otherwise(F.lit("valid")))
    return F.struct(contract.alias("contract_error"), rules.alias("rule_errors"), errors.alias("errors"),
                    status.alias("status"))


def payload_checks(payload: DataFrame) -> DataFrame:
    """Adds contract_error, rule_errors, errors (ordered codes) and status
    (valid, invalid, extract_failed) to ``canonical_payload`` rows.

    The outcome is computed once per row from the values it reads (see ``bind.let``), so a
    filter on ``status`` that the optimizer pushes down carries one copy of the checks.
    """
    outcome = let(F.struct(*[F.col(c) for c in CHECKED_VALUES]), _outcome)
    checked = payload.withColumn("_outcome", outcome)
    return checked.select(*payload.columns, *[F.col(f"_outcome.{f}").alias(f) for f in
                                              ["contract_error", "rule_errors", "errors", "status"]])


def payload_validation(payload: DataFrame) -> DataFrame:
    """Status and ordered error codes of every payload (see ``payload_checks``)."""
    return payload_checks(payload)
