r"""Match glob patterns one path segment at a time, so the full set of matches is never held in memory.

Uses Hadoop's syntax: ``*`` and ``?`` within a segment, ``[a-c]``, ``[!a]`` or ``[^a]``, ``{one,other}``, and ``\``
to escape a character. A hidden name matches only if the pattern specifies its first character literally.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

from tomekin.workers import register_pickle_by_value

register_pickle_by_value(__name__)

# Each pattern is a list of regexes, one per remaining path segment. An empty pattern indicates a full match.
SegmentPatterns = list[list[str]]

_LITERAL_PREFIX_RE = re.compile(r"[^:]+:(?://[^/]*)?(?:/[^/*?\[{\\]*(?=/|\Z))*/?")
_TOKEN_RE = re.compile(r"\\.|\[[!^]?+[^]/]+]|.", re.DOTALL)
_WILDCARDS = {"*": ".*", "?": "."}


class Glob(NamedTuple):
    """A location split into a literal ``root`` before the first wildcard segment and segment patterns (``routes``)."""

    root: str
    routes: SegmentPatterns

    @classmethod
    def literal(cls, uri: str) -> "Glob":
        """Create a glob that matches exactly ``uri``, treating special characters as literals."""
        return cls(uri, [[]])

    @classmethod
    def parse(cls, uri: str) -> "Glob":
        """Parse a URI, which must include a scheme, as a glob pattern."""
        root = _LITERAL_PREFIX_RE.match(uri)[0]
        expansions = _expand_braces(iter(_TOKEN_RE.findall(uri, len(root))))
        return cls(
            root,
            [
                [segment for segment in expansion.split("/") if segment]
                for expansion in expansions
            ],
        )


def is_hidden(name: str) -> bool:
    """Return whether a name denotes a hidden, non-data entry such as a marker or checksum file."""
    return name.startswith(("_", "."))


def is_full_match(patterns: SegmentPatterns) -> bool:
    """Return whether the current path is a match, meaning that some pattern has no segments left."""
    return [] in patterns


def match_segment(patterns: SegmentPatterns, name: str) -> SegmentPatterns:
    """Return the remaining segments of each pattern whose first segment matches ``name``."""
    matches = [
        pattern
        for pattern in patterns
        if pattern and re.fullmatch(pattern[0], name, re.DOTALL)
    ]
    return [
        rest
        for segment, *rest in matches
        if not is_hidden(name) or segment.startswith(re.escape(name[0]))
    ]


def _expand_braces(tokens: Iterator[str], is_nested: bool = False) -> list[str]:
    """Return one regex per combination of brace alternatives, stopping at the closing brace if nested."""
    completed, expansions = [], [""]
    for token in tokens:
        if is_nested and token == "}":
            break
        if is_nested and token == ",":
            completed, expansions = completed + expansions, [""]
        else:
            suffixes = (
                _expand_braces(tokens, is_nested=True)
                if token == "{"
                else [_token_to_regex(token)]
            )
            expansions = [
                prefix + suffix for prefix in expansions for suffix in suffixes
            ]
    return completed + expansions


def _token_to_regex(token: str) -> str:
    if token.startswith("[") and token.endswith("]"):
        negation = "^" if token[1] in "!^" else ""
        char_class = "-".join(map(re.escape, token[1 + len(negation) : -1].split("-")))
        return f"[{negation}{char_class}]"
    return _WILDCARDS.get(token) or re.escape(token[-1])
