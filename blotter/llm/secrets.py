"""Secrets in texts: known forms by pattern, others by how little they compress.

A generated key or password looks like nothing around it.  Each string that follows a
sensitive word is compressed together with its surroundings, by a compressor that already
knows common names of code.  What the string adds to the compressed size, per character, is
its novelty.  Words and names add little; random characters add nearly all their bytes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A secret stated by its name; its value, the second group, has 12 characters or more.  A
# match with a shorter value still uses up its text.
ASSIGNED = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE,
)
LEAST_ASSIGNED = 12
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
KINDS = ("assign", "access", "hex", "novel")

# Words after which code and prose state secrets; those of ASSIGNED among them.
SENSITIVE_WORDS = (
    "password passwd passphrase pwd secret token apikey api_key api-key accesskey access_key access-key "
    "privatekey private_key private-key credential authorization bearer signature"
).split()
SENSITIVE = re.compile("|".join(SENSITIVE_WORDS), re.ASCII | re.IGNORECASE)
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{12,}={0,2}")
# A digit, or a capital after a small letter: plain words of any language have neither.
GENERATED = re.compile(r"[0-9]|[a-z][A-Z]")
REACH = 48
AROUND = 256
LEAST_NOVELTY = 0.85

# Names that code often uses, so that they count as known wherever they stand.
IDENTIFIERS = """
access account address admin algorithm application argument array attribute authentication
authorization background boolean buffer button callback character certificate channel class
client collection column command component config configuration connection constant container
content context controller cookie counter create credential current customer database datetime
decode default definition delete description destination development device directory disabled
document domain download element enabled encode encryption endpoint environment error event
example exception execute expiration export expression external factory field filename filter
format function generate global group handler header height identifier image implementation
import index information initialize input instance integer interface internal invalid item
javascript keyboard language length library listener location logger manager maximum message
metadata method minimum module name namespace network notification number object operation
option organization output package parameter parent password path pattern permission placeholder
platform pointer position private process production profile project property protocol provider
public query random reader reference refresh register remote remove repository request required
resource response result return schema secret section security select sequence server service
session settings signature source standard static status storage string structure subscription
system template temporary terminal thread timeout timestamp token transaction transport undefined
update upload username validate value variable verification version visible warning width window
workspace writer abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 0123456789 xxxxxxxxxxxx
"""


class Novelty:
    """Compressed bytes that a string adds to its surroundings, per character of the string."""

    def __init__(self, identifiers: str = IDENTIFIERS):
        names = identifiers.split()
        # Code joins the same names in several ways.
        forms = (" ".join(names), "_".join(names).upper(), "".join(name.title() for name in names), "-".join(names))
        known = zstandard.ZstdCompressionDict("\n".join(forms).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        known.precompute_compress(level=19)
        self.compressor = zstandard.ZstdCompressor(dict_data=known, write_content_size=False)

    def __call__(self, before: str, value: str, after: str) -> float:
        # A copy of the string nearby doesn't make it any less of a secret.
        around = f"{after}\n{before}".replace(value, "").encode()
        size = len(self.compressor.compress(around + value.encode()))
        return (size - len(self.compressor.compress(around))) / len(value)


Span = tuple[int, int, str]


def names_secrets(text: str) -> bool:
    """Whether a sensitive word occurs at all, which is quicker to find out than where."""
    small = text.lower()
    return any(word in small for word in SENSITIVE_WORDS)


def known_forms(text: str) -> list[Span]:
    """(start, end, kind) of every string of a known form, leftmost first within a kind."""
    stated = ASSIGNED.finditer(text) if names_secrets(text) else ()
    return [
        *((*found.span(), "assign") for found in stated if len(found.group(2)) >= LEAST_ASSIGNED),
        *((*found.span(), "access") for found in ACCESS.finditer(text)),
        *((*found.span(), "hex") for found in HEX.finditer(text)),
    ]


def novel_strings(text: str, novelty: Novelty, least: float = LEAST_NOVELTY) -> Iterator[Span]:
    """(start, end, kind) of generated strings within ``REACH`` characters of a sensitive word."""
    if not names_secrets(text):
        return
    reached = 0
    for word in SENSITIVE.finditer(text):
        start = max(word.end(), reached)
        while (found := CANDIDATE.search(text, start)) and found.start() <= word.end() + REACH:
            start = reached = found.end()
            value = found.group()
            if GENERATED.search(value):
                before, after = text[max(0, found.start() - AROUND) : found.start()], text[start : start + AROUND]
                if novelty(before, value, after) >= least:
                    yield found.start(), start, "novel"


def secret_spans(text: str, novelty: Novelty) -> list[Span]:
    """All spans by start, then kind; a novel string that touches a known form is left out."""
    known = known_forms(text)
    edges = sorted((start, end) for start, end, _ in known)
    spans, at, covered = list(known), 0, 0
    for start, end, kind in novel_strings(text, novelty):
        while at < len(edges) and edges[at][0] < end:
            covered = max(covered, edges[at][1])
            at += 1
        if covered <= start:
            spans.append((start, end, kind))
    return sorted(spans, key=lambda span: (span[0], KINDS.index(span[2])))


def with_secrets(df: DataFrame, text: str = "text", into: str = "secrets", identifiers: str = IDENTIFIERS) -> DataFrame:
    """Append array ``into`` of (kind, start, end), by start, then kind in the order of ``KINDS``.

    Places count code points, the end excluded.  Spans of different kinds may overlap, but a
    ``novel`` one never overlaps another.  A null or empty text has no spans.  Each text is
    searched whole, and copies of a text give equal spans.  ``identifiers`` are the names
    that count as known, between white space.
    """

    @F.pandas_udf("array<struct<kind string, start int, end int>>")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        novelty = Novelty(identifiers)
        for texts in batches:
            yield pd.Series(
                [
                    [{"kind": kind, "start": start, "end": end} for start, end, kind in secret_spans(text or "", novelty)]
                    for text in texts
                ],
                dtype=object,
            )

    return df.withColumn(into, find(F.col(text)))
