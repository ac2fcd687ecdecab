"""Licence notice detection with a trained paragraph classifier, using only Spark SQL expressions.

The model is sparse and its size depends only on the templates, so it is embedded in the query plan.
Paragraphs are scored without a shuffle. Each predicted family is then confirmed by comparing the
paragraph with that family's templates.
"""

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame

from tickertone.functions.sql import (
    with_column_evaluated_once,
    is_in,
    literal,
    to_aliased_columns,
    numbers,
)
from tickertone.llm.fitting import bounded_sample
from tickertone.llm.license_model import (
    UNKNOWN,
    LicenseModel,
    LicenseTrainingConfig,
    train_license_model,
)
from tickertone.llm.license_notices import FAMILIES, ALL_RIGHTS_RESERVED, LicenseFamily
from tickertone.llm.texts import whole_text

NO_LICENSE = "none"
MIN_PROBABILITY = 0.5
MIN_SIMILARITY = 0.8

# A blank line, or a line break after the end of a sentence. Other breaks merely wrap the text.
_PARAGRAPH_BREAK = r"\n(?:\s*\n|(?<=[.!?]\n|[.!?]\r\n))"
_PARAGRAPHS = f"split(text, {literal(_PARAGRAPH_BREAK)})"
_WORD_SEPARATOR = r"[^\p{L}\p{N}]+"

# Paragraphs with these word stems may be notices, so they are excluded from the background sample.
_LEGAL_STEMS = (
    "(?i)licen|lizenz|right|recht|droit|derecho|permi|public domain|commons|gpl|cc.?by"
)


def fit_license_scanner(
    docs_df: DataFrame,
    families: Mapping[str, LicenseFamily] = FAMILIES,
    config: LicenseTrainingConfig = LicenseTrainingConfig(),
) -> LicenseModel:
    """Train the family classifiers with negative examples from the corpus, which may be empty."""
    texts_df = docs_df.select(
        whole_text().alias("text"), *to_aliased_columns(stratum="'all'")
    )
    sample_df = bounded_sample(
        texts_df, config.max_paragraphs, {"all": docs_df.count()}
    )
    paragraphs_df = sample_df.select(
        *to_aliased_columns(paragraphs=_PARAGRAPHS, draw="hash(text)")
    ).selectExpr("paragraphs[pmod(draw, size(paragraphs))] AS paragraph")
    short_df = paragraphs_df.filter(
        f"length(paragraph) <= {config.max_paragraph_chars}"
    )
    background_rows = short_df.filter(
        f"NOT paragraph RLIKE {literal(_LEGAL_STEMS)}"
    ).collect()
    return train_license_model(
        sorted(row.paragraph for row in background_rows), families, config
    )


def find_notices(docs_df: DataFrame, model: LicenseModel) -> DataFrame:
    """Return one row per detected notice, with its ``doc_id`` and zero-based ``paragraph_no``.

    Each row also has the ``family``, its calibrated ``probability`` and the ``similarity``: the
    highest fraction of any template's bigrams found in the paragraph. A notice that mentions a
    licence but has no confirmed family is ``unknown`` and gets the probability of being any notice.
    """
    return _scan(docs_df, model).selectExpr("doc_id", "paragraph_no", "inline(notices)")


def scan_licenses(docs_df: DataFrame, model: LicenseModel) -> DataFrame:
    """Return the primary ``license``, its ``probability`` and all ``licenses`` per ``doc_id``.

    A known licence takes precedence over "all rights reserved", followed by unknown notices. Ties
    go to the higher probability, then the name that sorts last. Texts without notices, including
    null or empty ones, get the licence ``none`` and a null probability. Rows with the same id are
    aggregated together, as are rows with a null id. Empty input returns no rows.
    """
    notices_df = _scan(docs_df, model).selectExpr("doc_id", "inline_outer(notices)")
    precedence = (
        f"family <> '{UNKNOWN}', family <> '{ALL_RIGHTS_RESERVED}', probability, family"
    )
    aggregations = to_aliased_columns(
        best=f"max(struct({precedence}))", licenses="sort_array(collect_set(family))"
    )
    return (
        notices_df.groupBy("doc_id")
        .agg(*aggregations)
        .selectExpr(
            "doc_id",
            f"nvl(best.family, '{NO_LICENSE}') AS license",
            "best.probability",
            "licenses",
        )
    )


def _scan(docs_df: DataFrame, model: LicenseModel) -> DataFrame:
    """Return one row per paragraph with an array of its detected ``notices``."""
    paragraphs_df = docs_df.select("doc_id", whole_text().alias("text")).selectExpr(
        "doc_id", f"posexplode({_PARAGRAPHS}) AS (paragraph_no, paragraph)"
    )
    weights = _nested_literal(model.weights, "map<string, array<double>>")
    add_weights = f"(total, gram) -> zip_with(total, {weights}[gram], (a, b) -> a + b)"
    has_weights = f"gram -> {is_in('gram', model.weights)}"
    normalised_text = "replace(lower(paragraph), 'licence', 'license')"
    column_exprs = {
        "words": f"split({normalised_text}, {literal(_WORD_SEPARATOR)})",
        "pairs": "zip_with(words, slice(words, 2, size(words)), (a, b) -> concat(a, ' ', b))",
        "grams": f"array_distinct(filter(concat(words, pairs), {has_weights}))",
        "logits": f"aggregate(grams, {numbers(model.bias)}, {add_weights})",
        "confirmed": _confirmed_families(model),
    }
    for name, expression in column_exprs.items():
        paragraphs_df = with_column_evaluated_once(paragraphs_df, name, expression)
    p_notice = _sigmoid("element_at(logits, -1)")
    unknown_notice = (
        f"struct('{UNKNOWN}' AS family, {p_notice} AS probability, NULL AS similarity)"
    )
    mentions_license = "exists(words, word -> startswith(word, 'licens'))"
    is_unknown = f"size(confirmed) = 0 AND {p_notice} >= {MIN_PROBABILITY} AND {mentions_license}"
    notices = to_aliased_columns(
        notices=f"if({is_unknown}, array({unknown_notice}), confirmed)"
    )
    return paragraphs_df.select("doc_id", "paragraph_no", *notices)


def _confirmed_families(model: LicenseModel) -> str:
    names = _nested_literal(list(model.templates), "array<string>")
    templates = _nested_literal(
        list(model.templates.values()), "array<array<array<string>>>"
    )
    is_candidate = f"k -> {_sigmoid('logits[k]')} >= {MIN_PROBABILITY}"
    candidates = f"filter(sequence(0, {len(model.templates) - 1}), {is_candidate})"
    containment = "template -> size(array_intersect(pairs, template)) / size(template)"
    to_notice = f"""k -> struct(
        {names}[k] AS family,
        {_sigmoid("logits[k]")} AS probability,
        array_max(transform({templates}[k], {containment})) AS similarity)"""
    confirmed = f"filter(transform({candidates}, {to_notice}), it -> it.similarity >= {MIN_SIMILARITY})"
    return f"if({_sigmoid('array_max(logits)')} >= {MIN_PROBABILITY}, {confirmed}, array())"


def _sigmoid(logit: str) -> str:
    return f"1 / (1 + exp(-{logit}))"


def _nested_literal(value: list | dict, schema: str) -> str:
    """Build SQL for a nested value, which Spark constant-folds into one literal during planning."""
    return f"from_json({literal(json.dumps(value, separators=(',', ':')))}, '{schema}')"
