"""Filter URLs with allow and block rules, falling back to weighted keyword matching with Aho-Corasick."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from streetpulse.llm.words import apply_text_udf

ALLOW, BLOCK = "allow", "block"

# A single match on one of these terms indicates adult content, pharmacy spam or pirated software.
STRICT_TERMS = frozenset(
    "camgirl camgirls cialis hentai keygen milf porn porno pornography viagra warez xxx".split()
)

# Terms that also have legitimate uses. Spam and advertising topics have weight 2, and associated terms have weight 1.
_TOPIC_TERMS = """ads adserver adult bet bets betting casino casinos crack escort escorts gambling jackpot loan loans lottery
    nude nudes payday pharmacy pill pills poker replica roulette sex sexy slots spam torrent webcam""".split()
_SPAM_TERMS = """bonus buy cash cheap click dating discount farm free girls hot instant prize track tracker win winner
    x""".split()
SOFT_TERMS = dict.fromkeys(_TOPIC_TERMS, 2) | dict.fromkeys(_SPAM_TERMS, 1)

_HOST_AND_PATH = r"://(?P<host>[^/?#]*)(?P<path>[^?#]*)"
_VERDICT_SCHEMA = """struct<host: string, path: string, rule: string, verdict: string,
    n_strict: bigint, n_soft: bigint, soft_weight: bigint, terms: array<string>>"""


@dataclass(frozen=True)
class UrlFilter:
    """A URL filtering policy. It holds only configuration and is serialized with every task.

    ``rules`` maps a host and path prefix, such as ``example.org/es/``, to ``ALLOW`` or ``BLOCK``. A rule matches its
    host and all subdomains if the URL's path starts with that prefix. The longest matching rule takes precedence, with
    ties broken by the longer host. If no rule matches, a URL is blocked if it contains any strict term, or at least
    ``min_soft_terms`` distinct soft terms with a total weight of at least ``min_soft_weight``. Terms are matched
    against the entire percent-decoded, lowercased URL and must not be adjacent to a letter, so ``essex`` has no match.
    """

    rules: Mapping[str, str] = field(default_factory=dict)
    strict_terms: frozenset[str] = STRICT_TERMS
    soft_terms: Mapping[str, int] = field(default_factory=SOFT_TERMS.copy)
    min_soft_terms: int = 2
    min_soft_weight: int = 3

    def __post_init__(self) -> None:
        for rule, verdict in self.rules.items():
            if verdict not in (ALLOW, BLOCK):
                raise ValueError(
                    f"the rule {rule!r} must say {ALLOW!r} or {BLOCK!r}, not {verdict!r}"
                )

    def judge(self, url: Column | str) -> Column:
        """Return a struct of ``host``, ``path``, the applied ``rule`` (or null), the ``verdict`` and the matched terms.

        The host follows the first ``://`` and is ASCII-lowercased; the path ends at ``?`` or ``#``. A URL that is null
        or lacks ``://`` has an empty host and path. ``n_strict`` counts occurrences, while ``n_soft`` counts distinct
        terms. Each row is evaluated independently, so no shuffle is needed.
        """
        arrow_type = to_arrow_type(DataType.fromDDL(_VERDICT_SCHEMA))
        return apply_text_udf(
            lambda urls: pa.array(self._judge(urls), arrow_type), _VERDICT_SCHEMA, url
        )

    def _judge(self, urls: pa.Array) -> list[tuple]:
        automaton = self._automaton()
        rule_trie = self._rules_by_host()
        hosts, paths = (
            part.fill_null("")
            for part in pc.extract_regex(urls, _HOST_AND_PATH).flatten()
        )
        results = []
        for url, host, path in zip(
            urls.to_pylist(), pc.ascii_lower(hosts).to_pylist(), paths.to_pylist()
        ):
            matches = _find_whole_word_matches(automaton, unquote(url or "").lower())
            n_strict = sum(weight is None for _, weight in matches)
            soft_matches = {
                term: weight for term, weight in matches if weight is not None
            }
            soft_weight = sum(soft_matches.values())
            is_rejected = n_strict > 0 or (
                len(soft_matches) >= self.min_soft_terms
                and soft_weight >= self.min_soft_weight
            )
            rule = _find_longest_matching_rule(rule_trie, host, path)
            verdict = self.rules.get(rule, BLOCK if is_rejected else ALLOW)
            results.append(
                (
                    host,
                    path,
                    rule,
                    verdict,
                    n_strict,
                    len(soft_matches),
                    soft_weight,
                    sorted(dict(matches)),
                )
            )
        return results

    def _automaton(self) -> ahocorasick.Automaton:
        """Build an Aho-Corasick automaton that yields each matched term and its weight (None for strict terms)."""
        automaton = ahocorasick.Automaton()
        for term, weight in {
            **self.soft_terms,
            **dict.fromkeys(self.strict_terms),
        }.items():
            automaton.add_word(term.lower(), (term.lower(), weight))
        automaton.make_automaton()
        return automaton

    def _rules_by_host(self) -> dict:
        """Build a trie of host labels in reverse order. A node's None key maps path prefixes to that host's rules."""
        trie: dict = {}
        for rule in self.rules:
            host, slash, path = rule.partition("/")
            node = trie
            for label in reversed(host.lower().split(".")):
                node = node.setdefault(label, {})
            node.setdefault(None, {})[slash + path] = rule
        return trie


def _find_whole_word_matches(
    automaton: ahocorasick.Automaton, url: str
) -> list[tuple[str, int | None]]:
    padded = f" {url} "
    return [
        (term, weight)
        for end_index, (term, weight) in (
            automaton.iter(padded, 1, len(url) + 1) if len(automaton) else ()
        )
        if not padded[end_index - len(term)].isalpha()
        and not padded[end_index + 1].isalpha()
    ]


def _find_longest_matching_rule(node: dict, host: str, path: str) -> str | None:
    matching_rules = []
    for label in reversed(host.split(".")):
        if (node := node.get(label)) is None:
            break
        matching_rules.extend(
            rule
            for prefix, rule in node.get(None, {}).items()
            if path.startswith(prefix)
        )
    return max(reversed(matching_rules), key=len, default=None)
