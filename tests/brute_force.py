"""Brute-force reference implementations of the jobs that cannot be expressed in SQL."""

from __future__ import annotations

import csv
import io
import math
import re
import string
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping
from datetime import date, datetime
from itertools import combinations

import numpy as np

from tallyhouse.functions.csv_text import NULL_TOKENS
from tallyhouse.model import HEADER_TO_COLUMN


def read_file(content: bytes, encoding: str | None) -> tuple[str, list[dict[str, str]]]:
    """Return a file's status and, if it is valid, its data records keyed by header name."""
    if encoding not in (None, "latin1", "utf-8"):
        return "undecodable", []
    return _read_csv(content, encoding or "latin1", extra_columns=False)


def read_export(content: bytes, encoding: str) -> tuple[str, list[tuple[tuple, tuple]]]:
    """Like :func:`read_file`, but accept any encoding and split each record into eight standard fields and extras."""
    status, records = _read_csv(content, encoding, extra_columns=True)
    rows = (
        {name: text for name, text in record.items() if text not in NULL_TOKENS}
        for record in records
    )
    return status, [
        (
            tuple(row.pop(name, None) for name in HEADER_TO_COLUMN),
            tuple(sorted(row.items())),
        )
        for row in rows
    ]


def silver_from_blocks(blocks: Iterable[Mapping]) -> list[tuple]:
    """Reassemble files from their blocks and return the cleaned, deduplicated rows, including extra columns."""
    blocks_by_file = defaultdict(list)
    unique_rows = {}
    for block in sorted(blocks, key=lambda block: block["block_id"]):
        blocks_by_file[block["file_id"]].append(block)
    for file_id, file_blocks in sorted(blocks_by_file.items()):
        _, records = read_export(
            b"".join(block["block_bytes"] for block in file_blocks),
            file_blocks[0]["file_encoding"],
        )
        for record_number, (
            (
                invoice,
                stock_code,
                description,
                quantity,
                date_text,
                price,
                *customer_fields,
            ),
            extra,
        ) in enumerate(records, 1):
            timestamp = read_time(date_text)
            units = read_number(quantity)
            unit_price = read_number(price)
            load_date = file_blocks[0]["load_date"]
            if timestamp and invoice and (units or 0) > 0 and (unit_price or 0) > 0:
                extra_arrays = list(dict(extra)), list(dict(extra).values())
                row = (
                    file_id,
                    record_number,
                    load_date,
                    invoice,
                    stock_code,
                    description,
                    units,
                    timestamp,
                    unit_price,
                    *customer_fields,
                    *extra_arrays,
                )
                unique_rows.setdefault(
                    (
                        load_date,
                        invoice,
                        stock_code,
                        description,
                        quantity,
                        timestamp,
                        price,
                        *customer_fields,
                        extra,
                    ),
                    row,
                )
    return list(unique_rows.values())


def _read_csv(
    content: bytes, encoding: str, extra_columns: bool
) -> tuple[str, list[dict[str, str]]]:
    try:
        text = content.decode(
            "utf-8-sig" if encoding.lower() in ("utf-8", "utf8") else encoding
        )
        records = [
            record
            for record in csv.reader(io.StringIO(text, newline=""), strict=True)
            if record
        ]
    except (UnicodeDecodeError, LookupError):
        return "undecodable", []
    except csv.Error:
        return "open_quote", []
    if not records:
        return "no_header", []
    header, *data = records
    if sorted(
        name for name in header if name in HEADER_TO_COLUMN or not extra_columns
    ) != sorted(HEADER_TO_COLUMN):
        return "bad_header", []
    if any(len(record) > len(header) for record in data):
        return "long_record", []
    return "ok" if data else "no_rows", [
        dict(zip(header, record, strict=False)) for record in data
    ]


def landed(file: Mapping) -> Iterator[tuple]:
    """Yield each record of a source file as its record number followed by the eight standard fields."""
    for record_number, record in enumerate(
        read_file(file["file_bytes"], file["file_encoding"])[1], 1
    ):
        yield record_number, *(
            None if record.get(name, "") in NULL_TOKENS else record[name]
            for name in HEADER_TO_COLUMN
        )


def read_time(text: str | None) -> datetime | None:
    text = (text or "").strip(string.whitespace)
    if iso_match := re.fullmatch(
        r"(\d{4})-(\d\d)-(\d\d)(?:[ T](\d\d):(\d\d)(?::(\d\d))?)?", text, re.ASCII
    ):
        year, month, day, *time_parts = map(int, iso_match.groups("0"))
    elif slash_match := re.fullmatch(
        r"(\d\d?)/(\d\d?)/(\d{4})(?: (\d\d?):(\d\d)(?::(\d\d))?)?", text, re.ASCII
    ):
        month, day, year, *time_parts = map(int, slash_match.groups("0"))
        month, day = (day, month) if month > 12 else (month, day)
    else:
        return None
    try:
        return datetime(year, month, day, *time_parts)
    except ValueError:
        return None


def read_number(text: str | None) -> float | None:
    text = (text or "").strip(string.whitespace)
    try:
        return (
            float(text)
            if set(text) <= set("0123456789+-.eE") and math.isfinite(float(text))
            else None
        )
    except ValueError:
        return None


def fact_from_files(files: Iterable[Mapping]) -> list[tuple]:
    """Return the expected fact table rows for a warehouse loaded from ``files``."""
    seen = set()
    customer_keys = {}
    product_keys = {}
    facts = []
    for file in sorted(files, key=lambda file: file["file_id"]):
        for (
            _,
            invoice,
            stock_code,
            description,
            quantity,
            date_text,
            price,
            customer,
            country,
        ) in landed(file):
            timestamp = read_time(date_text)
            units = read_number(quantity) or 0
            unit_price = read_number(price) or 0
            dedup_key = (
                file["load_date"],
                invoice,
                stock_code,
                description,
                quantity,
                timestamp,
                price,
                customer,
                country,
            )
            if (
                timestamp
                and invoice
                and units > 0
                and unit_price > 0
                and dedup_key not in seen
            ):
                seen.add(dedup_key)
                in_calendar = date(2000, 1, 1) <= timestamp.date() <= date(2025, 1, 1)
                date_key = (
                    (timestamp.date() - date(2000, 1, 1)).days + 2 if in_calendar else 1
                )
                surrogate_keys = customer_keys.setdefault(
                    customer, len(customer_keys) + 1
                ), product_keys.setdefault(stock_code, len(product_keys) + 1)
                facts.append(
                    (date_key, *surrogate_keys, units, unit_price, units * unit_price)
                )
    return facts


def build_baskets(lines: Iterable[Mapping]) -> list[set]:
    baskets = defaultdict(set)
    for line in lines:
        if line["invoice"] and line["stock_code"] is not None:
            baskets[line["invoice"]].add(line["stock_code"])
    return list(baskets.values())


def frequent_pairs(baskets: Iterable[set], min_baskets: int) -> dict[tuple, int]:
    counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    return {pair: count for pair, count in counts.items() if count >= min_baskets}


def find_frequent_itemsets(
    baskets: list[set], min_baskets: int, prefix: tuple = ()
) -> Iterator[tuple[tuple, int]]:
    """Yield frequent itemsets of two or more items that extend ``prefix``, with their support counts.

    Every basket must contain ``prefix``.
    """
    counts = Counter(
        item for basket in baskets for item in basket if not prefix or item > prefix[-1]
    )
    for item, count in counts.items():
        if count >= min_baskets:
            if prefix:
                yield (*prefix, item), count
            yield from find_frequent_itemsets(
                [basket for basket in baskets if item in basket],
                min_baskets,
                (*prefix, item),
            )


def find_connected_components(edges: Iterable[tuple]) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))
    return components


def page_rank(weights: Mapping[tuple, int], damping: float = 0.85) -> dict:
    """Return each node's degree and exact PageRank score."""
    index = {
        node: position
        for position, node in enumerate(
            sorted({node for edge in weights for node in edge})
        )
    }
    adjacency = np.zeros((len(index), len(index)))
    for (a, b), weight in weights.items():
        adjacency[index[a], index[b]] = adjacency[index[b], index[a]] = weight
    coefficients = np.eye(len(index)) - damping * adjacency / adjacency.sum(axis=0)
    scores = np.linalg.solve(
        coefficients, np.full(len(index), (1 - damping) / len(index))
    )
    return {
        node: (np.count_nonzero(adjacency[position]), scores[position])
        for node, position in index.items()
    }
