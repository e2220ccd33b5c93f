"""Extraction of anomaly tables and species cards from landed HTML pages.

Spark's XPath functions need well-formed XML, which scraped HTML is not, so
pages are parsed with the standard library's forgiving ``html.parser`` inside
``mapInPandas``: Spark partitions the pages, and each Python worker turns a
batch of pages into rows. Records missing a required field are returned with
a reason instead of failing the job.
"""

from __future__ import annotations

from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ecoledger.workers import ship_package

ANOMALY_ROWS = "page_id bigint, row_position int, region string, year string, anomaly string, reason string"
SPECIES_CARDS = (
    "page_id bigint, card_position int, common_name string, scientific_name string, "
    "population_trend string, red_list_category string, scope string, reason string"
)


def _classes(attrs: list) -> set:
    for name, value in attrs:
        if name == "class" and value:
            return set(value.split())
    return set()


def _attr(attrs: list, key: str):
    for name, value in attrs:
        if name == key:
            return value
    return None


class _AnomalyTable(HTMLParser):
    """Collects ``tr role=row`` rows: text of the first link, and the
    ``data-sortval`` of the second cell."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.rows = []
        self._row = None

    def handle_starttag(self, tag, attrs):
        if tag == "tr" and _attr(attrs, "role") == "row":
            self._row = {"cells": 0, "link": None, "in_link": False, "sortval": None}
            self.rows.append(self._row)
        elif self._row is not None:
            if tag == "td":
                self._row["cells"] += 1
                if self._row["cells"] == 2:
                    self._row["sortval"] = _attr(attrs, "data-sortval")
            elif tag == "a" and self._row["link"] is None:
                self._row["link"] = ""
                self._row["in_link"] = True

    def handle_endtag(self, tag):
        if self._row is None:
            return
        if tag == "a":
            self._row["in_link"] = False
        elif tag == "tr":
            self._row["in_link"] = False
            self._row = None

    def handle_data(self, data):
        if self._row is not None and self._row["in_link"]:
            self._row["link"] += data


def anomaly_rows(page_id: int, region: str, html: str) -> list[tuple]:
    """(page_id, row_position, region, year, anomaly, reason) per data row; the
    header row is skipped and row_position counts data rows from 1."""
    parser = _AnomalyTable()
    parser.feed(html or "")
    parser.close()
    out = []
    for position, row in enumerate(parser.rows[1:], start=1):
        year = row["link"].strip() if row["link"] is not None else None
        anomaly = row["sortval"].strip() if row["sortval"] is not None else None
        reason = None
        if year is None:
            reason = "row has no year link"
        elif anomaly is None:
            reason = "second cell has no data-sortval"
        out.append((page_id, position, region, year, anomaly, reason))
    return out


class _SpeciesCards(HTMLParser):
    """Collects ``li.list-results__item`` cards and their fields."""

    FIELDS = {
        ("h2", "list-results__title"): "title",
        ("p", "list-results__subtitle"): "subtitle",
        ("span", "species-population"): "population",
        ("span", "species-assessment"): "assessment",
    }

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.cards = []
        self._card = None
        self._field = None
        self._depth = 0

    def handle_starttag(self, tag, attrs):
        classes = _classes(attrs)
        if tag == "li" and "list-results__item" in classes:
            self._card = {"title": None, "subtitle": [], "population": None, "assessment": None, "category": None}
            self.cards.append(self._card)
            self._field = None
            self._depth = 1
            return
        if self._card is None:
            return
        if tag == "li":
            self._depth += 1
        if tag == "a" and "species-category" in classes and self._card["category"] is None:
            self._card["category"] = _attr(attrs, "title")
        for (field_tag, field_class), field in self.FIELDS.items():
            if tag == field_tag and field_class in classes:
                self._field = (field, tag)
                if field == "subtitle":
                    self._card["subtitle"].append("")
                elif self._card[field] is None:
                    self._card[field] = ""
                else:
                    self._field = None

    def handle_endtag(self, tag):
        if self._field is not None and tag == self._field[1]:
            self._field = None
        if tag == "li" and self._card is not None:
            self._depth -= 1
            if self._depth == 0:
                self._card = None
                self._field = None

    def handle_data(self, data):
        if self._card is None or self._field is None:
            return
        field = self._field[0]
        if field == "subtitle":
            self._card["subtitle"][-1] += data
        else:
            self._card[field] += data


def _clean(text):
    return None if text is None else text.strip()


def species_cards(page_id: int, html: str) -> list[tuple]:
    """One tuple per card, in page order; ``reason`` is set for rejected cards."""
    parser = _SpeciesCards()
    parser.feed(html or "")
    parser.close()
    out = []
    for position, card in enumerate(parser.cards, start=1):
        scientific = _clean(card["subtitle"][-1]) if card["subtitle"] else None
        category = _clean(card["category"])
        assessment = _clean(card["assessment"])
        scope = assessment.split(", ", 1)[0] if assessment is not None else None
        reason = None
        if scientific is None:
            reason = "card has no subtitle"
        elif card["category"] is None:
            reason = "card has no category title"
        out.append(
            (page_id, position, _clean(card["title"]), scientific, _clean(card["population"]), category, scope, reason)
        )
    return out


def _anomaly_batches(batches):
    for pdf in batches:
        rows = []
        for page_id, region, html in zip(pdf["page_id"], pdf["region"], pdf["html"]):
            rows.extend(anomaly_rows(int(page_id), region, html))
        yield pd.DataFrame(rows, columns=["page_id", "row_position", "region", "year", "anomaly", "reason"])


def _species_batches(batches):
    columns = ["page_id", "card_position", "common_name", "scientific_name", "population_trend", "red_list_category", "scope", "reason"]
    for pdf in batches:
        rows = []
        for page_id, html in zip(pdf["page_id"], pdf["html"]):
            rows.extend(species_cards(int(page_id), html))
        yield pd.DataFrame(rows, columns=columns)


def anomaly_page_rows(pages: DataFrame) -> DataFrame:
    """All data rows of anomaly pages (url '/series/<region>/'), rejects included."""
    anomaly_pages = pages.where(F.col("url").rlike("/series/[^/]+/")).select(
        "page_id", F.regexp_extract("url", "/series/([^/]+)/", 1).alias("region"), "html"
    )
    ship_package(pages.sparkSession)
    return anomaly_pages.mapInPandas(_anomaly_batches, ANOMALY_ROWS)


def species_page_cards(pages: DataFrame) -> DataFrame:
    """All cards of species search pages, rejects included."""
    species_pages = pages.where(F.col("url").contains("/search?")).select("page_id", "html")
    ship_package(pages.sparkSession)
    return species_pages.mapInPandas(_species_batches, SPECIES_CARDS)


def extract_anomaly_html(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted rows, quarantined rows with page_id, row_position and reason)."""
    rows = anomaly_page_rows(pages)
    accepted = rows.where(F.col("reason").isNull()).drop("reason")
    rejected = rows.where(F.col("reason").isNotNull()).select("page_id", "row_position", "reason")
    return accepted, rejected


def extract_species_html(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(one record per scientific name, quarantined cards).

    The first card of a name fixes its position; its values come from its
    last card, in (page_id, card position) order.
    """
    return species_records(species_page_cards(pages))


def species_records(cards: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The same from parsed cards, which are read more than once."""
    accepted = cards.where(F.col("reason").isNull())
    rejected = cards.where(F.col("reason").isNotNull()).select("page_id", "card_position", "reason")
    values = ["common_name", "population_trend", "red_list_category", "scope"]
    merged = accepted.groupBy("scientific_name").agg(
        F.min(F.struct("page_id", "card_position")).alias("first"),
        F.max(F.struct("page_id", "card_position", *values)).alias("last"),
    )
    records = merged.select(
        "scientific_name",
        F.col("first.page_id").alias("first_page_id"),
        F.col("first.card_position").alias("first_card_position"),
        *[F.col(f"last.{v}").alias(v) for v in values],
    )
    return records, rejected
