"""Licence detection by the digest of a text's canonical form, using only built-in Spark expressions.

The canonical form ignores differences that do not change a licence: case, punctuation, line wrapping, comment markers,
list numbers, copyright lines and equivalent spellings. Any other difference, even one word, prevents a match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.functions.sql import with_sql_columns, alias_expressions, quoted
from tillhouse.operators.lookups import join_lookups
from tillhouse.sources.scratch import stage

# Maps each spelling variant to its canonical spelling.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authorisation": "authorization",
    "authorised": "authorized",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "copyright owner": "copyright holder",
    "copyright owners": "copyright holders",
    "favour": "favor",
    "fulfil": "fulfill",
    "fulfilment": "fulfillment",
    "https": "http",
    "judgement": "judgment",
    "labelled": "labeled",
    "labour": "labor",
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "licencing": "licensing",
    "non commercial": "noncommercial",
    "non infringement": "noninfringement",
    "offence": "offense",
    "organisation": "organization",
    "per cent": "percent",
    "practise": "practice",
    "programme": "program",
    "recognise": "recognize",
    "share alike": "sharealike",
    "sub license": "sublicense",
    "sublicence": "sublicense",
    "utilisation": "utilization",
    "whilst": "while",
    "wilful": "willful",
}

_LINE_START = r"(?m)^[^\p{L}\p{N}©\v]*+"
# Require a year, symbol or placeholder, to avoid matching a wrapped sentence that begins with "copyright".
_COPYRIGHT = r"(?:copyright[\h:]*+(?:\(c\)|©|\d{4}|[<\[{])|©|c\)\h*+\d{4}).*+(?:\W++all rights reserved)?"
_LIST_NUMBER = r"(?:\d{1,2}|[a-z]|[ivx]{2,4})[.)](?=\h++\S)"
_IGNORED = quoted(f"{_LINE_START}(?:{_COPYRIGHT}|{_LIST_NUMBER})")
_PUNCTUATION = quoted(r"[^\p{L}\p{N}]{2,}+|[^\p{L}\p{N} ]")


def with_canonical_digest(df: DataFrame) -> DataFrame:
    """Replace ``text`` with ``digest``, the SHA-256 of its canonical form, or null if no words remain."""
    stripped_expr = (
        f"regexp_replace(replace(lower(text), '&', ' and '), {_IGNORED}, '')"
    )
    cleaned_df = with_sql_columns(
        df,
        text=f"regexp_replace(concat(' ', {stripped_expr}, ' '), {_PUNCTUATION}, ' ')",
    )
    variant_words_sql = ", ".join(
        quoted(variant.split()[0]) for variant in EQUIVALENT_SPELLINGS
    )
    replacements_sql = ", ".join(
        f"array(' {variant} ', ' {canonical} ')"
        for variant, canonical in EQUIVALENT_SPELLINGS.items()
    )
    # A match consumes the space before the next word, so replace twice to handle consecutive occurrences.
    canonical_df = with_sql_columns(
        cleaned_df,
        text=f"""trim(if(arrays_overlap(split(text, ' '), array({variant_words_sql})), aggregate(array({replacements_sql}), text,
                         (done, pair) -> replace(replace(done, pair[0], pair[1]), pair[0], pair[1])), text))""",
    )
    return with_sql_columns(
        canonical_df, digest="if(text = '', NULL, unhex(sha2(text, 256)))"
    ).drop("text")


def scan_licenses(docs_df: DataFrame, licenses_df: DataFrame) -> DataFrame:
    """Match each full text, and each of its lines, against ``licenses_df`` (license_id, digest).

    Returns one row per doc_id with ``text_digest``; ``license_id``, the licence matching the full text; and
    ``licenses``, the sorted ids matching the full text or any single line. A text without words has a null digest and
    no matches. Rows with the same id, including null, are treated as one document and take the minimum digest and
    license_id. If licences share a digest, the minimum id is used. The digests are broadcast only if they fit within
    the session's broadcast threshold.
    """
    lookup_df = stage(
        licenses_df.groupBy("digest").agg(
            *alias_expressions(license_id="min(license_id)")
        )
    )
    text_and_lines_expr = (
        "posexplode_outer(array_prepend(split(text, '\\n'), text)) AS (line, text)"
    )
    digests_df = with_canonical_digest(
        docs_df.selectExpr("doc_id", text_and_lines_expr)
    )
    joined_df = join_lookups(
        digests_df, (lookup_df, ["digest"]), spread_by=["doc_id", "line"]
    )
    return joined_df.groupBy("doc_id").agg(
        *alias_expressions(
            text_digest="lower(hex(min(digest) FILTER (WHERE line = 0)))",
            license_id="min(license_id) FILTER (WHERE line = 0)",
            licenses="sort_array(collect_set(license_id))",
        )
    )
