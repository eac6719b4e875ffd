"""Licence detection by sentence matching (based on German, Manabe and Inoue, 2010).

Each text is split into sentences, each sentence is normalised and mapped to the identifiers of the patterns it
matches, and the document's identifier sequence is matched against ordered rules. The scan is a single projection of
SQL expressions: it requires no shuffle, and texts without a cue keyword are never split.
"""

import operator
import re
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playcast.llm.corpus import bind_once, text_or_empty, select_texts
from playcast.llm.license_catalog import (
    CATALOG,
    CATEGORIES,
    LicenseCatalog,
    LicenseRule,
)

_UNKNOWN, _OTHER = "unknown", "other"
# Split at blank lines, or at terminal punctuation followed by whitespace unless it ends an initial or abbreviation.
_SENTENCE_END_PATTERN = (
    r"[.!?](?<!\b(?:[A-Zv]|Inc|Ltd|Corp|Co)\.)[\"')]?\s|\n[ \t\r#*/;]*\n"
)


def _has_cue(text: Column, catalog: LicenseCatalog) -> Column:
    return bind_once(
        F.lower(text),
        lambda lower_text: reduce(operator.or_, map(lower_text.contains, catalog.cues)),
    )


def normalize_sentence(sentence: Column) -> Column:
    normalized = F.replace(
        F.replace(F.lower(sentence), F.lit("licenc"), F.lit("licens")),
        F.lit("©"),
        F.lit(" copyright "),
    )
    return F.trim(F.regexp_replace(normalized, "[^a-z0-9]+", " "))


def sentence_identifiers(text: Column, catalog: LicenseCatalog = CATALOG) -> Column:
    """Return the text's sentence identifiers in order. Known sentences joined without punctuation each yield one."""

    def match_patterns(sentence: Column) -> Column:
        positions = (
            F.struct(
                F.regexp_instr(sentence, F.lit(rf"\b(?:{pattern})\b"), 0).alias("at"),
                F.lit(name).alias("name"),
            )
            for name, pattern in catalog.sentences.items()
        )
        matched_names = F.sort_array(
            F.filter(F.array(*positions), lambda position: position["at"] > 0)
        )["name"]
        fallback = F.array(
            F.when(sentence.rlike(catalog.unknown), _UNKNOWN).otherwise(_OTHER)
        )
        return bind_once(
            matched_names,
            lambda names: F.when(F.size(names) > 0, names).otherwise(fallback),
        )

    def identify(sentence: Column) -> Column:
        return F.when(
            _has_cue(sentence, catalog),
            bind_once(normalize_sentence(sentence), match_patterns),
        ).otherwise(F.array(F.lit(_OTHER)))

    sentences = F.filter(
        F.split(text, _SENTENCE_END_PATTERN), lambda sentence: sentence.rlike(r"\p{L}")
    )
    return F.when(
        _has_cue(text, catalog), F.flatten(F.transform(sentences, identify))
    ).otherwise(F.array())


def _rule_pattern(sentences: str, max_skipped: int) -> str:
    """Convert a rule to a regular expression over a sequence of identifiers, each wrapped in angle brackets."""
    gap_pattern = f"(?:<(?:{_OTHER}|{_UNKNOWN}|copyright)>){{0,{max_skipped}}}"
    pattern, seen_required = "", False
    for token in sentences.split():
        sentence_pattern = (
            f"<(?:{'|'.join(map(re.escape, token.rstrip('?').split('|')))})>"
        )
        pattern += f"(?:{gap_pattern * seen_required}{sentence_pattern}){'?' * token.endswith('?')}"
        seen_required = seen_required or not token.endswith("?")
    return pattern


def _match_rules(
    identifiers: Column, catalog: LicenseCatalog, max_skipped: int
) -> Column:
    """Apply the rules in order. Each match consumes its sentences, so a shorter rule cannot match them again."""

    def rule_to_struct(rule: LicenseRule) -> Column:
        pattern = _rule_pattern(rule.sentences, max_skipped)
        return F.named_struct(
            *map(
                F.lit,
                (
                    "license",
                    rule.license,
                    "category",
                    rule.category,
                    "pattern",
                    pattern,
                ),
            )
        )

    def apply_rule(state: Column, rule: Column) -> Column:
        remaining = F.regexp_replace(state["rest"], rule["pattern"], F.lit("<>"))
        next_state = F.struct(
            remaining.alias("rest"), F.array_append(state["found"], rule).alias("found")
        )
        return F.when(F.rlike(state["rest"], rule["pattern"]), next_state).otherwise(
            state
        )

    empty_matches = F.array().cast(
        "array<struct<license: string, category: string, pattern: string>>"
    )
    sequence = F.concat(F.lit("<"), F.array_join(identifiers, "><"), F.lit(">"))
    initial_state = F.struct(sequence.alias("rest"), empty_matches.alias("found"))
    has_notice = F.exists(identifiers, lambda name: name != _OTHER)
    return F.when(
        has_notice,
        F.aggregate(
            F.array(*map(rule_to_struct, catalog.rules)), initial_state, apply_rule
        ),
    ).otherwise(initial_state)


def detect_licenses(
    text: Column, catalog: LicenseCatalog = CATALOG, max_skipped: int = 2
) -> Column:
    """Return a struct of ``licenses``, ``category`` and ``sentences`` for a non-null text. See ``scan_licenses``."""
    ordered_categories = F.array(*map(F.lit, CATEGORIES))

    def build_result(identifiers: Column, matches: Column) -> Column:
        sentences = F.array_remove(identifiers, _OTHER)
        matches_no_rule = (F.size(sentences) > 0) & (F.size(matches["found"]) == 0)
        has_unknown = matches_no_rule | F.array_contains(identifiers, _UNKNOWN)
        categories = F.array_append(
            matches["found"]["category"],
            F.when(has_unknown, "unknown").otherwise("none"),
        )
        return F.struct(
            F.array_sort(F.array_distinct(matches["found"]["license"])).alias(
                "licenses"
            ),
            F.element_at(F.array_intersect(ordered_categories, categories), -1).alias(
                "category"
            ),
            sentences.alias("sentences"),
        )

    return bind_once(
        sentence_identifiers(text, catalog),
        lambda names: bind_once(
            _match_rules(names, catalog, max_skipped),
            lambda matches: build_result(names, matches),
        ),
    )


def scan_licenses(
    docs: DataFrame, catalog: LicenseCatalog = CATALOG, max_skipped: int = 2
) -> DataFrame:
    """Return each row's ``doc_id``, sorted ``licenses``, most restrictive ``category`` and recognised ``sentences``.

    Up to ``max_skipped`` unrelated sentences may appear between consecutive sentences of a rule. Mentions of a
    licence without a grant, and negated grants, do not match. If a granted licence is not in the catalogue, or the
    recognised sentences match no rule, the category is at least ``unknown``. Null and empty texts have the category
    ``none``. Rows with duplicate or null IDs are included, other columns are ignored, and an empty corpus returns
    no rows.
    """
    result = detect_licenses(F.col("text"), catalog, max_skipped)
    return select_texts(docs).select("doc_id", F.inline(F.array(result)))


def filter_by_license_category(
    docs: DataFrame, categories: list[str], catalog: LicenseCatalog = CATALOG
) -> DataFrame:
    """Keep the rows whose ``scan_licenses`` category is in ``categories``, preserving all columns."""
    return docs.filter(
        detect_licenses(text_or_empty(), catalog)["category"].isin(categories)
    )
