"""Rule-based licence detection at sentence level, following German, Manabe and Inoue (2010).

Each text is split into normalised sentences, each sentence is mapped to the identifiers of the known licence sentences
it contains, and the rules are matched in order against that sequence. Any other sentence breaks a sequence, so
scattered or out-of-order clauses do not match a licence.
"""

import re
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortcast.functions.sql import literal
from cohortcast.llm import license_rules
from cohortcast.llm.frames import expand_struct, bind_once, text_or_empty
from cohortcast.llm.license_rules import Rule

# Abbreviations whose full stop does not end a sentence: single letters (initials, "v.", clause labels) and name parts.
ABBREVIATION = r"\b(?:[a-z]|co|corp|dr|inc|jr|llc|ltd|st)\."
# A sentence ends at terminal punctuation, or at a line without letters or digits.
SENTENCE_END = rf"[.!?](?<!{ABBREVIATION})\s|\n[^\p{{L}}\p{{N}}\n]*+\n"
PREAMBLE_SENTENCE = f"(?:<(?:{'|'.join(license_rules.PREAMBLE)})>)"
CLOSING_SENTENCE = (
    f"(?:<(?:{'|'.join(license_rules.PREAMBLE + license_rules.CLOSING)})>)"
)
INCIDENTAL_START = (
    rf"^\W*+(?:{license_rules.HEADER_FIELD}|{license_rules.NO_LIABILITY})".replace(
        " ", r"\W++"
    )
)
# Spelling variants and their normalised forms.
SPELLING_REPLACEMENTS = {"licenc": "licens", "©": " copyright ", "+": " or later "}
SPELLING_REPLACEMENTS |= {"n't": " not", "n’t": " not", "cannot": "can not"}
UNKNOWN, OTHER = "unknown", "other"


def scan_licenses(
    documents: DataFrame, rules: Sequence[Rule] = license_rules.RULES
) -> DataFrame:
    """Detect the licences declared in each text, without a shuffle.

    Adds ``licenses`` in order of appearance, ``license`` and ``license_category`` for the most restrictive one (ties go
    to the last by name), and ``license_sentences``, the matched identifiers. A text that mentions licensing but matches
    no rule has the category ``unknown``. Any other text without a licence, including null and empty, has ``none``.
    A negated grant declares no licence. Every term of an SPDX expression counts, and unrecognised terms are reported as
    ``NOASSERTION``. A rights-reserved statement is part of the adjacent notice; on its own it makes a text proprietary.
    Bans on commercial use or copying, and confidentiality markings, count as additional licences wherever they appear.

    Rows are scanned independently, so ids, duplicate rows and other columns do not affect the result. Existing columns
    with the same name as an output column are overwritten.
    """

    def summarise(identifiers: Column, licenses: Column) -> Column:
        strictest = F.array_max(
            F.transform(licenses, lambda name: _strictness_sort_key(name, rules))
        )
        evidence = F.filter(
            identifiers, lambda name: ~name.isin(OTHER, *license_rules.INCIDENTAL)
        )
        mentions_licensing = F.size(F.array_remove(evidence, "copyright")) > 0
        category = F.get(F.lit(list(license_rules.CATEGORIES)), strictest["strictness"])
        return F.struct(
            strictest["name"].alias("license"),
            F.coalesce(
                category, F.when(mentions_licensing, UNKNOWN), F.lit("none")
            ).alias("license_category"),
            licenses.alias("licenses"),
            evidence.alias("license_sentences"),
        )

    sentence_ids = bind_once(F.lower(text_or_empty()), _sentence_identifiers)
    scan_result = bind_once(
        sentence_ids,
        lambda ids: bind_once(
            _match_rules(ids, rules), lambda names: summarise(ids, names)
        ),
    )
    return expand_struct(documents, scan_result)


def _sentence_identifiers(lower_text: Column) -> Column:
    def get_identifiers(sentence: Column) -> Column:
        expression = F.regexp_extract(sentence, license_rules.SPDX_TAG, 1)
        return (
            F.when(
                sentence.contains("spdx-") & (expression != ""), _spdx_terms(expression)
            )
            .when(
                _has_cue(sentence) | sentence.rlike(INCIDENTAL_START),
                bind_once(_normalise_sentence(sentence), _classify_sentence),
            )
            # A sentence without letters, such as a clause number, does not break a sequence.
            .when(sentence.rlike(r"\p{L}"), F.array(F.lit(OTHER)))
            .otherwise(F.array())
        )

    text_with_isolated_tags = F.regexp_replace(
        lower_text, license_rules.SPDX_TAG, "\n\n$0\n\n"
    )
    sentences = F.split(text_with_isolated_tags, SENTENCE_END)
    return F.when(
        _has_cue(lower_text), F.flatten(F.transform(sentences, get_identifiers))
    ).otherwise(F.array())


def _has_cue(lower_text: Column) -> Column:
    return reduce(or_, map(lower_text.contains, license_rules.CUE_KEYWORDS))


def _spdx_terms(expression: Column) -> Column:
    spdx_names = F.expr(literal(license_rules.SPDX_NAMES))

    def to_identifier(term: Column) -> Column:
        license_name = F.coalesce(
            *(
                F.try_element_at(spdx_names, key)
                for key in (term, F.regexp_replace(term, r"-\d.*|\+", ""))
            )
        )
        grant = F.concat(
            F.lit("grant:"),
            F.coalesce(license_name, F.lit(license_rules.UNLISTED_LICENSE)),
        )
        return F.when(
            license_name.isNull() & term.rlike(license_rules.SPDX_EXCEPTION),
            "license_exception",
        ).otherwise(grant)

    terms = F.regexp_extract_all(expression, F.lit(license_rules.SPDX_TERM), 0)
    return F.transform(
        F.filter(terms, lambda term: ~term.isin(*license_rules.SPDX_OPERATORS)),
        to_identifier,
    )


def _normalise_sentence(sentence: Column) -> Column:
    for variant, replacement in SPELLING_REPLACEMENTS.items():
        sentence = F.replace(sentence, F.lit(variant), F.lit(replacement))
    return F.trim(F.regexp_replace(sentence, r"[^\p{L}\p{N}]+", " "))


def _classify_sentence(sentence: Column) -> Column:
    """Return the identifiers of the known licence sentences in ``sentence``, from left to right.

    There can be several if a full stop is missing. A grant yields ``grant:NAME`` for each licence it lists, or
    ``denial:NAME`` if it is negated.
    """
    name_patterns = {
        name: pattern for name, (_, pattern) in license_rules.LICENSE_NAMES.items()
    }
    any_name = _alternation_pattern(name_patterns.values())
    denial_prefix = f"{license_rules.DENIAL} "
    grant = f"(?:{denial_prefix})?{license_rules.GRANT} {any_name}(?:{license_rules.NAME_SEPARATOR} {any_name})*+"

    def classify_match(match: Column) -> Column:
        def label_mentions(prefix: Column) -> Column:
            mentions = F.regexp_extract_all(match, F.lit(any_name), 0)
            return F.transform(
                mentions,
                lambda mention: F.concat(
                    prefix, _matching_pattern_name(mention, name_patterns)
                ),
            )

        grant_ids = bind_once(
            F.when(match.rlike(f"^{denial_prefix}"), "denial:").otherwise("grant:"),
            label_mentions,
        )
        sentence_id = _matching_pattern_name(match, license_rules.SENTENCE_PATTERNS)
        return bind_once(
            sentence_id,
            lambda name: F.when(name.isNull(), grant_ids).otherwise(F.array(name)),
        )

    def classify_matches(matches: Column) -> Column:
        fallback_id = F.when(
            sentence.rlike(_alternation_pattern([license_rules.LEGAL_WORDS])), UNKNOWN
        ).otherwise(OTHER)
        return F.when(
            F.size(matches) > 0, F.flatten(F.transform(matches, classify_match))
        ).otherwise(F.array(fallback_id))

    return bind_once(
        F.regexp_extract_all(
            sentence,
            F.lit(
                _alternation_pattern([*license_rules.SENTENCE_PATTERNS.values(), grant])
            ),
            0,
        ),
        classify_matches,
    )


def _alternation_pattern(patterns: Iterable[str]) -> str:
    return rf"\b(?:{'|'.join(patterns)})\b"


def _matching_pattern_name(match: Column, patterns: Mapping[str, str]) -> Column:
    """Return the name of the first pattern that fully matches ``match``."""
    return F.coalesce(
        *(
            F.when(match.rlike(f"^(?:{pattern})$"), name)
            for name, pattern in patterns.items()
        )
    )


def _match_rules(identifiers: Column, rules: Sequence[Rule]) -> Column:
    """Encode the identifiers as ``<a><b>``, replace each rule's matches with ``[licence]``, and extract those names."""
    sequence = _collapse_preambles(
        F.concat(F.lit("<"), F.array_join(identifiers, "><"), F.lit(">"))
    )
    for rule in rules:
        step_patterns = (
            f"(?:<{re.escape(step.rstrip('?'))}>){'?' * step.endswith('?')}"
            for step in rule.sequence.split()
        )
        notice_pattern = (
            f"{PREAMBLE_SENTENCE}*{''.join(step_patterns)}{CLOSING_SENTENCE}*+"
        )
        sequence = F.regexp_replace(sequence, notice_pattern, f"[{rule.license}]")
    return F.array_distinct(F.regexp_extract_all(sequence, F.lit(r"\[([^\]]+)\]"), 1))


def _collapse_preambles(sequence: Column) -> Column:
    """Deduplicate identifiers within each run of preamble sentences, so multiple copyright holders count as one.

    Runs are matched with a possessive quantifier, so stack usage does not grow with run length.
    """
    runs = F.regexp_extract_all(sequence, F.lit(f"{PREAMBLE_SENTENCE}++|<[^>]*>"), 0)
    return F.array_join(
        F.flatten(
            F.transform(runs, lambda run: F.array_distinct(F.split(run, "(?=<)")))
        ),
        "",
    )


def _strictness_sort_key(name: Column, rules: Sequence[Rule]) -> Column:
    strictness_by_license = {
        rule.license: license_rules.CATEGORIES.index(rule.category) for rule in rules
    }
    return F.struct(
        F.expr(literal(strictness_by_license))[name].alias("strictness"),
        name.alias("name"),
    )
