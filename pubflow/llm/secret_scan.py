"""Find secrets in texts, and link the parts of credentials that come in several.

Assignments, access identifiers and long hexadecimal strings are reported
wherever they stand. A bare secret or an endpoint is weak evidence: many
harmless strings look the same. Each is reported only if the parts that complete
it stand within the same scope, a stretch of ``SCOPE`` characters around it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pubflow.llm.spans import find_all, near
from pubflow.llm.text import whole

#: Characters between the parts of one credential, at most.
SCOPE = 200

ASSIGNMENT = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEXADECIMAL = r"[0-9a-f]{24,}"
BARE_SECRET = r"(?<![A-Za-z0-9+/=])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])"
ENDPOINT = r"https?://[A-Za-z0-9][A-Za-z0-9.:-]*"


def strong_spans(text: Column) -> Column:
    """Assignments of six characters or more, access identifiers and hexadecimal strings."""
    assigned = F.filter(find_all(text, ASSIGNMENT, "assign", 0, group=2), lambda s: F.length(s["value"]) >= 6)
    return F.concat(assigned, find_all(text, ACCESS, "access", 1), find_all(text, HEXADECIMAL, "hex", 2))


def linked_spans(text: Column, strong: Column) -> Column:
    """Bare secrets near an access identifier, and endpoints near both.

    A bare secret mixes small letters, capitals and digits. The parts are joined
    on their intervals within the text, which most texts without an identifier skip.
    """
    access = F.filter(strong, lambda s: s["kind"] == "access")
    mixed = lambda s: s["value"].rlike("[a-z]") & s["value"].rlike("[A-Z]") & s["value"].rlike("[0-9]")
    secrets = near(find_all(text, BARE_SECRET, "secret", 3), access, SCOPE, mixed)
    endpoints = near(near(find_all(text, ENDPOINT, "endpoint", 4), access, SCOPE), secrets, SCOPE)
    return F.when(F.size(access) > 0, F.concat(secrets, endpoints)).otherwise(F.slice(strong, 1, 0))


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` (``text, ...``) with ``strong`` and ``linked``, arrays of spans.

    Null texts count as empty ones and hold no spans. Other columns pass through;
    those named like a result are replaced. An empty table gives an empty result.
    """
    return (
        docs.withColumn("strong", strong_spans(whole(F.col("text"))))
        .withColumn("linked", linked_spans(whole(F.col("text")), F.col("strong")))
    )
