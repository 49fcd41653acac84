"""Markup, infoboxes and categories of wiki pages. All texts are made up for the tests."""

from __future__ import annotations

import pytest

from shardpress.functions import markup
from shardpress.operators import markup as pages_markup

PAGES = "wiki string, page_id long, title string, text string"


@pytest.mark.parametrize("text, expected", [
    ("", ""),
    ("a<!-- [[b]]\n -->c <ref name=x/>d<REF>{{cite\n|x}}</ref> e", "ac d e"),
    ("{{a|{{b|{{c}}}}}}x{|\n| {{d}}\n|}y{{z", "xy{{z"),
    ("{{a {| b |} c}}d", "d"),
    ("[[A]] [[B|b c]] [[File:x.jpg|thumb|on [[D|d]]]]e[[ category:F]]", "A b c e"),
    ("[[Help:X|]]y [[un", "y [[un"),
    ("[https://a.example/x y z] [http://b.example] [ftp://c d]", "y z [http://b.example] [ftp://c d]"),
    ("a<br />b<BR>c <b class='x'>d</b> 1 < 2 > 0", "a b c d 1 < 2 > 0"),
    ("'''bold''' it's ''so''", "bold it's so"),
    ("== Head ==\n\n \t\n* one\n*# two\n: ; three =\n=\n= not", "Head\none\ntwo\n; three =\n= not"),
])
def test_plain_text(text, expected):
    assert markup.plain_text(text) == expected


def boxes(text):
    return [markup.infobox_fields(box) for box in markup.infoboxes(text)]


def test_infoboxes():
    assert boxes("{{Infobox  Film\n| a = 1 = 2 |b=[[x|y]]|c={{z|d=3}}|e|a= 4\n| f = }} }}") == [
        ("film", {"a": "1 = 2", "b": "[[x|y]]", "c": "{{z|d=3}}", "f": ""} | {"a": "4"})]
    assert boxes("{{ infobox|a={{Infobox b|c=1}}}} {{other|{{INFOBOX d|e=2}}") == [
        ("", {"a": "{{Infobox b|c=1}}"}), ("d", {"e": "2"})]
    assert boxes("{{Infobox open|a=1 {{Infobox x|b=2}} ") == [("x", {"b": "2"})]
    assert boxes("{{{Infobox x|b={2}}}") == [("x", {"b": "{2"})]
    assert boxes("}} {{Infobox x|b=[[1|c=2}}") == [("x", {"b": "[[1|c=2"})]
    assert len(boxes("{{Infobox a" * 50_000 + "}}")) == 1  # many that never close take no longer


def test_facts_and_texts_of_pages(spark):
    rows = [("qa", 1, "A", "{{Info<!-- x -->box t|a=1|b=}}''x''{{Infobox|c=<!-- 2 -->3}}"), ("qa", 2, "B", None),
            ("qa", 3, "C", "#Redirect [[A]]"), ("qa", 4, "D", "")]
    pages = spark.createDataFrame(rows, PAGES)
    assert sorted(map(tuple, pages_markup.infobox_facts(pages).collect())) == [
        (1, "qa", 0, "t", "a", "1"), (1, "qa", 1, "", "c", "3")]
    assert sorted(map(tuple, pages_markup.plain_text(pages).collect())) == [
        (1, "qa", "A", "x"), (2, "qa", "B", None), (4, "qa", "D", "")]
