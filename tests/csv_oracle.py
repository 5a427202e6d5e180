"""Brute-force reading of stored CSV lines with Python's csv module, for comparison."""

from __future__ import annotations

import csv

REQUIRED = ["company_name", "company_website", "employee_size", "location"]


def read_files(rows: list[tuple[int, int, str]]) -> list[tuple]:
    """Header-bound records ``(file_id, line_no, name, website, size, location)`` of (file_id, line_no, line) rows."""
    by_file: dict[int, list[tuple[int, str]]] = {}
    for fid, no, line in rows:
        by_file.setdefault(fid, []).append((no, line))
    out = []
    for fid, items in by_file.items():
        items.sort()
        numbers = [n for n, _ in items]
        texts = [t for _, t in items]
        if texts and texts[0].startswith("\ufeff") and numbers[0] == 1:
            texts[0] = texts[0][1:]
        reader = csv.reader(texts)
        header = None
        consumed = 0
        for row in reader:
            first = consumed
            consumed = reader.line_num
            if row == []:
                continue
            if header is None:
                header = row
                continue
            if any(c not in header for c in REQUIRED):
                continue
            values = dict(zip(header, row))
            out.append((fid, numbers[first], *[values.get(c) or "" for c in REQUIRED]))
    return sorted(out)
