"""Brute-force reading of landing CSV bodies with Python's csv module, for tests."""

from __future__ import annotations

import csv
import io

from trendlens.sources.snapshots import FEED_COLUMNS


def parse_body(body: str) -> tuple[list[str], list[list[str]]]:
    records = [r for r in csv.reader(io.StringIO(body, newline=""), strict=False) if r != []]
    if not records:
        return [], []
    return [h.strip() for h in records[0]], records[1:]


def expected_rows(files) -> list[tuple]:
    """(file_name, 16 text columns) per data record; empty fields are null."""
    out = []
    for file_name, body in files:
        header, data = parse_body(body)
        for rec in data:
            row = [file_name]
            for name in FEED_COLUMNS:
                if name in header:
                    i = header.index(name)
                    v = rec[i] if i < len(rec) else None
                    row.append(v if v != "" else None)
                else:
                    row.append(None)
            out.append(tuple(row))
    return out


def _header_ends_in_crlf(body: str) -> bool:
    """Whether the first line break outside quotes is CRLF."""
    in_quotes = False
    for i, ch in enumerate(body):
        if ch == '"':
            in_quotes = not in_quotes
        elif ch in "\r\n" and not in_quotes:
            return body[i:i + 2] == "\r\n"
    return False


def expected_audit(files) -> list[tuple]:
    out = []
    for file_name, body in files:
        header, data = parse_body(body)
        out.append((
            file_name,
            len(header),
            len(data),
            tuple(sorted(set(FEED_COLUMNS) - set(header))),
            tuple(sorted(set(header) - set(FEED_COLUMNS))),
            bool(header) and _header_ends_in_crlf(body),
            sum(1 for r in data if len(r) != len(header)),
        ))
    return out
