"""Brute-force reading of the CSV line table with Python's csv module, as an
independent check of the Spark record parser."""

from __future__ import annotations

import csv
from collections import defaultdict

import pyarrow.parquet as pq

from starmart.functions.text import NA_TOKENS, SOURCE_COLUMNS


def parse_rows(rows):
    """Parse physical-line rows (dicts) file by file; returns accepted records
    keyed by line id and a shape summary per file."""
    files = defaultdict(list)
    for row in rows:
        files[row["file_name"]].append(row)
    records, shapes = {}, {}
    for name, lines in files.items():
        lines.sort(key=lambda r: r["line_no"])
        reader = csv.reader([r["raw"].decode("latin-1") + "\n" for r in lines], strict=False)
        recs, starts, upto = [], [], 0
        for fields in reader:
            if upto and fields:
                recs.append([*fields[:-1], fields[-1].removesuffix("\n")])
                starts.append(lines[upto])
            upto = reader.line_num
        long_records = sum(1 for f in recs if len(f) > 8)
        shapes[name] = dict(
            load_date=lines[0]["load_date"], records=len(recs),
            short_records=sum(1 for f in recs if len(f) < 8), long_records=long_records,
            null_fields=sum(1 for f in recs for v in f if v in NA_TOKENS), rejected=long_records > 0,
        )
        if long_records:
            continue
        for fields, start in zip(recs, starts):
            values = [None if v in NA_TOKENS else v for v in fields] + [None] * 8
            records[start["line_id"]] = dict(file_name=name, load_date=start["load_date"],
                                             **dict(zip(SOURCE_COLUMNS, values[:8])))
    return records, shapes


def parse_files(path: str):
    return parse_rows(pq.read_table(path).to_pylist())
