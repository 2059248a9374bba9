"""Finding credentials in texts, and telling live-looking ones from examples by who holds them, in built-in functions.

A string that many unrelated owners have is a copied example; one that a single owner has, and that looks random, is
probably that owner's own. Only SHA-256 digests of the candidates leave the scan, never the candidates themselves.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from streetpulse.functions.expressions import let_sql, named_struct_sql
from streetpulse.llm.documents import (
    join_by_document,
    document_key,
    prepare_join_side,
    with_row_ids,
)
from streetpulse.plans.joins import lookup_join

LIVE = "live"
EXAMPLE = "example"
PLACEHOLDER = "placeholder"


@dataclass(frozen=True)
class SecretPattern:
    """A pattern whose leftmost, non-overlapping matches are candidates if their ``group`` has ``min_length``.

    Candidates of a *base* kind are always reported. The others are reported only if they look live. Every match holds
    one of the ``clues``, so texts without any are spared the much slower pattern.
    """

    name: str
    pattern: str
    clues: Sequence[str] = ("",)
    is_base: bool = False
    group: int = 0
    min_length: int = 8


# The published prefixes of tokens for code hosting, chat, payment and cloud services, and of signed web tokens.
_VENDOR_PREFIX = "gh[pousr]_|glpat-|xox[abprs]-|[sr]k_live_|AIza|eyJ"
_ASSIGNMENT = r"(?i)(password|passwd|secret|token|api_?key)[\x22\x27]? *[:=] *[\x22\x27]?([\w+/.=-]+)"
_MIXED_CHARACTERS = r"(?=[A-Za-z_]*+[0-9])(?=[a-z0-9_]*+[A-Z])(?=[A-Z0-9_]*+[a-z])"

SECRET_PATTERNS = (
    SecretPattern("assign", _ASSIGNMENT, [":", "="], is_base=True, group=2),
    SecretPattern("access", r"AKIA[A-Z0-9]{12,}", ["AKIA"], is_base=True),
    SecretPattern("hex", r"[0-9a-f]{32,}", is_base=True),
    SecretPattern(
        "vendor",
        rf"(?<![\w-])(?:{_VENDOR_PREFIX})[\w.-]{{16,}}",
        ["_", "-", "AIza", "eyJ"],
    ),
    SecretPattern("url", r"(?<=://)[^\s/:@]++:([^\s/@]++)(?=@)", ["://"], group=1),
    SecretPattern(
        "pem",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----([^-]++)-----END [A-Z ]*PRIVATE KEY-----",
        ["KEY-----"],
        group=1,
    ),
    SecretPattern(
        "opaque", rf"(?<!\w)(?=\w{{24}}){_MIXED_CHARACTERS}\w++", string.digits
    ),
)

# What people write where a credential belongs.
_PLACEHOLDER_WORDS = "(?i)example|sample|dummy|changeme|placeholder|redacted|password|your[_-]|xxxx|12345678"
_MIN_DISTINCT_CHARACTERS = 6


def scan_secrets(
    documents: DataFrame,
    repository: Column,
    owner: Column,
    example_owners: int = 3,
    example_repositories: int = 10,
) -> DataFrame:
    """One row per input row: its ``doc_id`` and its ``secrets``, by start and then in the order of ``KINDS``.

    A secret has the ``start`` and exclusive ``end`` of its match in code points, its ``kind``, ``is_base``, the numbers
    of distinct repositories and owners that hold its value anywhere in ``documents``, and a ``verdict``: ``EXAMPLE``
    from ``example_owners`` owners on, or from ``example_repositories`` repositories of several owners on; otherwise
    ``PLACEHOLDER`` if the value does not look random, and else ``LIVE``.

    A null text has no secrets. Null repositories and owners each count as one more. Repeated rows are reported alike
    and change no count. Other columns are left out.
    """
    scanned = _scan(documents, repository, owner)
    return scanned.join(
        _collect_secrets(scanned, example_owners, example_repositories),
        ["row", "document"],
        "left",
    ).select("document.doc_id", F.coalesce("secrets", F.array()).alias("secrets"))


def redact_secrets(
    documents: DataFrame,
    repository: Column,
    owner: Column,
    example_owners: int = 3,
    example_repositories: int = 10,
    mask: str = "[SECRET]",
) -> DataFrame:
    """All rows and columns, with one ``mask`` in the ``text`` for each run of secrets that ``scan_secrets`` reports."""
    found = _collect_secrets(
        _scan(documents, repository, owner), example_owners, example_repositories
    )
    reached = F.max("end").over(_preceding_spans_window("start", "end"))
    gaps = (
        found.selectExpr("row", "document", "inline(secrets)")
        .withColumn("reached", F.coalesce(reached, F.lit(0)))
        .groupBy("row", "document")
        .agg(
            F.sort_array(
                F.collect_list(
                    F.expr("if(start >= reached, struct(reached, start), NULL)")
                )
            ).alias("gaps"),
            F.max("end").alias("last_end"),
        )
        .drop("row")
        .distinct()
    )
    # In UTF-32 a gap is found by arithmetic, where UTF-8 would be walked from the start for each of them.
    gap_text = "decode(concat(X'0000FEFF', substr(wide, 4 * gap.reached + 1, 4 * (gap.start - gap.reached))), 'UTF-32')"
    kept = let_sql(
        {"wide": "encode(row.text, 'UTF-32')"}, f"transform(gaps, gap -> {gap_text})"
    )
    redacted = F.concat_ws(mask, F.expr(kept), F.expr("substr(row.text, last_end + 1)"))
    row = F.col("row").withField(
        "text", F.when(F.col("gaps").isNull(), F.col("row.text")).otherwise(redacted)
    )
    return (
        join_by_document(documents, prepare_join_side(gaps, F.size("gaps")))
        .select(row.alias("row"))
        .select("row.*")
    )


def _scan(documents: DataFrame, repository: Column, owner: Column) -> DataFrame:
    """The one pass over the texts. It keeps of each row who holds it, and the sizes and digests of its matches."""
    matches = F.expr(
        f"concat({', '.join(_matches_sql(number, kind) for number, kind in enumerate(SECRET_PATTERNS))})"
    )
    holder = [repository.alias("repository"), owner.alias("owner")]
    return with_row_ids(
        documents.select(document_key(), *holder, matches.alias("matches")), "row"
    )


def _matches_sql(number: int, kind: SecretPattern) -> str:
    """All matches of one kind. ``stride`` is the distance from the end of the match before to the end of this one."""
    pattern = f"r'{kind.pattern}'"
    match = named_struct_sql(
        kind_number=number,
        stride="length(gaps[i]) + length(matches[i])",
        size="length(matches[i])",
        digest=f"if(length(value) >= {kind.min_length}, unhex(sha2(value, 256)), NULL)",
        looks_random=f"""size(array_distinct(split(value, ''))) >= {_MIN_DISTINCT_CHARACTERS}
            AND NOT value RLIKE '{_PLACEHOLDER_WORDS}'""",
    )
    located = let_sql(
        {
            "matches": f"regexp_extract_all(text, {pattern}, 0)",
            "gaps": f"split(text, {pattern})",
        },
        f"transform(found, (value, i) -> {match})",
    )
    has_clue = " OR ".join(f"contains(text, '{clue}')" for clue in kind.clues)
    found = {
        "found": f"if({has_clue}, regexp_extract_all(text, {pattern}, {kind.group}), array())"
    }
    return let_sql(found, f"if(size(found) = 0, array(), {located})")


def _collect_secrets(
    scanned: DataFrame, example_owners: int, example_repositories: int
) -> DataFrame:
    """``row``, ``document`` and ``secrets`` of the rows that have any."""
    matches = scanned.select("*", F.posexplode("matches").alias("place", "match")).drop(
        "matches"
    )
    matches = matches.select("*", "match.*").drop("match")

    # Each step aggregates before its shuffle, so a value that everyone has costs no task more than any other.
    ownership = (
        matches.dropna(subset="digest")
        .select("digest", "owner", "repository")
        .distinct()
        .groupBy("digest", "owner")
        .count()
        .groupBy("digest")
        .agg(F.sum("count").alias("n_repositories"), F.count("*").alias("n_owners"))
    )
    is_example = f"n_owners >= {example_owners} OR n_owners > 1 AND n_repositories >= {example_repositories}"
    up_to_here = (
        Window.partitionBy("row", "kind_number")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    candidates = matches.withColumn("end", F.sum("stride").over(up_to_here)).dropna(
        subset="digest"
    )
    judged = lookup_join(
        candidates.drop("owner", "repository"), ownership, ["digest"]
    ).withColumns(
        {
            "start": F.col("end") - F.col("size"),
            "kind": F.get(
                F.lit([kind.name for kind in SECRET_PATTERNS]), "kind_number"
            ),
            "is_base": F.get(
                F.lit([kind.is_base for kind in SECRET_PATTERNS]), "kind_number"
            ),
            "verdict": F.when(F.expr(is_example), EXAMPLE)
            .when(F.col("looks_random"), LIVE)
            .otherwise(PLACEHOLDER),
        }
    )
    secret = F.struct(
        "start", "end", "kind", "is_base", "n_repositories", "n_owners", "verdict"
    ).alias("secret")
    return (
        judged.filter(F.col("is_base") | (F.col("verdict") == LIVE))
        .withColumn(
            "reached",
            F.max("end").over(_preceding_spans_window("start", "kind_number")),
        )
        .filter("is_base OR reached IS NULL OR reached < end")
        .groupBy("row", "document")
        .agg(
            F.sort_array(F.collect_list(F.struct("start", "kind_number", secret)))[
                "secret"
            ].alias("secrets")
        )
    )


def _preceding_spans_window(*order: str) -> WindowSpec:
    return (
        Window.partitionBy("row")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
