"""Column expressions for parsing URLs and matching them against allow and block rules."""

import string
from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    lit,
    regexp_extract,
    regexp_replace,
    struct,
    substring_index,
    translate,
    when,
)

ALLOW, BLOCK = "allow", "block"

# Common two-label public suffixes. For any other host, the suffix is its last label.
PUBLIC_SUFFIXES = frozenset(
    "ac.uk co.uk gov.uk org.uk com.au edu.au net.au org.au co.nz co.za co.in co.jp ne.jp or.jp "
    "co.kr com.ar com.br com.cn com.mx com.sg com.tr com.tw blogspot.com github.io".split()
)
_MAX_SUFFIX_LABELS = 4


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to the prefix ``path``."""

    verdict: str
    host: str
    path: str = ""


def url_host(url: Column | str) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing only ASCII.

    Returns an empty string if the URL is null or has no ``://``.
    """
    host = coalesce(regexp_extract(url, "://([^/?#]*)", 1), lit(""))
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column | str) -> Column:
    """Extract the path, up to ``?`` or ``#``. Empty if the URL is null or has no ``://``."""
    return coalesce(regexp_extract(url, "://[^/?#]*([^?#]*)", 1), lit(""))


def host_name(host: Column | str) -> Column:
    """Strip the userinfo, port and trailing dot from a host."""
    return regexp_replace(substring_index(host, "@", -1), r"\.?(:\d*)?\z", "")


def suffix_and_domain(
    host: Column, suffixes: Collection[str] = PUBLIC_SUFFIXES
) -> tuple[Column, Column]:
    """Return a host name's longest public suffix and registrable domain (suffix plus one label).

    For an IP address, the suffix is empty and the domain is the address itself.
    """
    n_labels = lit(1)
    for count in range(2, _MAX_SUFFIX_LABELS + 1):
        candidate = substring_index(host, ".", -count)
        n_labels = when(candidate.isin(*sorted(suffixes)), count).otherwise(n_labels)
    is_ip = host.rlike(r"\A([\d.]+|\[.*\])\z")
    suffix, domain = (
        call_function("substring_index", host, lit("."), -n)
        for n in (n_labels, n_labels + 1)
    )
    return when(is_ip, "").otherwise(suffix), when(is_ip, host).otherwise(domain)


def longest_matching_rule(
    host: Column, path: Column, rules: Sequence[UrlRule]
) -> Column:
    """Return the longest match as a struct of ``rule`` and ``verdict``, or null. Block wins ties.

    Rules are inlined into the query plan, so this is intended for small, hand-written rule sets.
    """
    matches = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(
            rules, key=lambda r: (-len(r.host + r.path), r.verdict != BLOCK, r)
        )
    ]
    return coalesce(*matches, lit(None).cast("struct<rule: string, verdict: string>"))
