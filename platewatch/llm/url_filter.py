"""Allow or block URLs by the longest matching rule, looked up in a broadcast trie."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewatch.llm import ragged
from platewatch.llm.urls import extract_host, extract_path
from platewatch.llm.words import to_bytes_list, text_function

ALLOW, BLOCK = "allow", "block"
MAX_RULES = 1_000_000


class Rule(NamedTuple):
    """An allow or block rule for paths starting with ``path`` on a host and its subdomains."""

    verdict: str
    host: str
    path: str = ""

    @property
    def name(self) -> str:
        return self.host + self.path

    @property
    def precedence(self) -> tuple:
        """Sort key that prefers the longer rule, then the longer host, then block over allow."""
        return len(self.name), len(self.host), self.verdict == BLOCK


@dataclass(slots=True)
class _TrieNode:
    children: dict = field(default_factory=dict)
    # Rules ending at this node, keyed by the part of their path after the last slash.
    rules: dict[bytes, Rule] = field(default_factory=dict)


class RuleTrie:
    """A trie of rules keyed by host labels from right to left, then by path segments.

    A lookup takes one step per host label and path segment, regardless of the number of rules.
    """

    _PATHS = None  # Sentinel key that separates host labels from path segments.

    def __init__(self, rules: Sequence[Rule]):
        self._root = _TrieNode()
        for rule in rules:
            *segments, prefix = rule.path.encode().split(b"/")
            node = self._root
            for key in [
                *reversed(rule.host.encode().lower().split(b".")),
                self._PATHS,
                *segments,
            ]:
                node = node.children.setdefault(key, _TrieNode())
            node.rules[prefix] = _highest_precedence_rule(
                [rule, node.rules.get(prefix, rule)]
            )

    def match(self, host: bytes, path: bytes) -> Rule | None:
        """Return the highest-precedence rule matching the host and path, if any."""
        return _highest_precedence_rule(self._fitting(host, path.split(b"/")))

    def _fitting(self, host: bytes, segments: list[bytes]) -> Iterator[Rule]:
        host_node = self._root
        for label in reversed(host.split(b".")):
            if (host_node := host_node.children.get(label)) is None:
                return
            path_node = host_node.children.get(self._PATHS)
            for segment in segments:
                if path_node is None:
                    break
                yield from (
                    rule
                    for prefix, rule in path_node.rules.items()
                    if segment.startswith(prefix)
                )
                path_node = path_node.children.get(segment)


def _highest_precedence_rule(rules) -> Rule | None:
    return max(rules, key=lambda rule: rule.precedence, default=None)


def apply_url_rules(
    pages: DataFrame, rules: Sequence[Rule], default: str = ALLOW
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, the matched ``rule`` and its ``verdict`` per row.

    If no rule matches, the rule is null and the verdict is ``default``. This includes a ``url``
    that is null, empty or missing ``://``, whose host and path are empty. ``Rule.precedence``
    breaks ties. Each row is evaluated independently, regardless of its id and length. Other columns
    are not read, and empty input gives an empty result. No shuffle is required. The rules are
    broadcast, so passing more than ``MAX_RULES`` raises ``ValueError``.
    """
    if len(rules) > MAX_RULES:
        raise ValueError(
            f"{len(rules)} rules are more than the {MAX_RULES} that fit a broadcast"
        )
    if unknown := {default, *(rule.verdict for rule in rules)} - {ALLOW, BLOCK}:
        raise ValueError(f"Unknown verdicts: {sorted(unknown)}")
    trie_broadcast = pages.sparkSession.sparkContext.broadcast(RuleTrie(rules))

    def match_batch(hosts: list[bytes], paths: pa.Array) -> pa.Array:
        matches = list(map(trie_broadcast.value.match, hosts, to_bytes_list(paths)))
        return ragged.to_struct_array(
            rule=pa.array([rule and rule.name for rule in matches], pa.string()),
            verdict=pa.array(
                [rule.verdict if rule else default for rule in matches], pa.string()
            ),
        )

    match_udf = text_function(
        pages.sparkSession, match_batch, "struct<rule: string, verdict: string>"
    )
    url = F.col("url")
    parsed_df = pages.select(
        "page_id", extract_host(url).alias("host"), extract_path(url).alias("path")
    )
    decisions_df = parsed_df.withColumn("decision", match_udf("host", "path"))
    return decisions_df.select(*parsed_df.columns, "decision.*")
