"""Replaces addresses and user names in log lines by stable pseudonyms.

A pseudonym is a keyed digest (HMAC-SHA-256) of the original, so nobody can work it out
without the secret.  The secret travels inside the function that tasks run and not as
a literal of the query, which Spark would print in plans and event logs.
"""

from __future__ import annotations

import hmac
import re
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from fwlens.functions import QUOTED_TOKEN

_NUMBER = "(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]{1,2})"
IPV4 = rf"(?<![0-9])(?<![0-9]\.){_NUMBER}(?:\.{_NUMBER}){{3}}(?![0-9])(?!\.[0-9])"


def pseudonymize(line: str, pseudonym) -> str:
    """``line`` with the value of every ``user`` key and every IPv4 address elsewhere replaced
    by ``pseudonym(kind, original)``; quotes around a value and empty values stay."""
    out, at = [], 0

    def addresses(end: int) -> None:
        start = at
        for found in _ADDRESS.finditer(line, at):
            if found.end() > end:
                break
            out.extend((line[start:found.start()], pseudonym("address", found[0])))
            start = found.end()
        out.append(line[start:end])

    for token in _TOKEN.finditer(line):
        if token[0].startswith("user="):
            value = token[0][5:].strip('"')
            if value:
                begin = line.index(value, token.start() + 5)
                addresses(begin)
                out.append(pseudonym("user", value))
                at = begin + len(value)
    addresses(len(line))
    return "".join(out)


_ADDRESS, _TOKEN = re.compile(IPV4), re.compile(QUOTED_TOKEN)


def pseudonymized(line: Column | str, secret: bytes) -> Column:
    """The pseudonymised form of each line; null stays null.  Equal originals of a kind get
    equal pseudonyms (32 hexadecimal digits) wherever the same secret is used."""
    @F.arrow_udf("string")
    def replaced(lines: pa.Array) -> pa.Array:
        @lru_cache(maxsize=100_000)
        def pseudonym(kind: str, original: str) -> str:
            return hmac.digest(secret, f"{kind}:{original}".encode("utf-8", "surrogatepass"), "sha256").hex()[:32]

        return pa.array([None if t is None else pseudonymize(t, pseudonym) for t in lines.to_pylist()], pa.string())

    return replaced(line)
