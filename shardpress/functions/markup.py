"""Reading one page's wiki markup: nested templates, links and tables, which no regular expression
alone can match. Marks are matched in any case of A to Z."""

from __future__ import annotations

import re
from collections.abc import Iterator

from shardpress.functions.text import WHITESPACE_AND_CONTROLS

ANY_CASE = re.ASCII | re.IGNORECASE | re.DOTALL

COMMENT = re.compile(r"<!--.*?-->", ANY_CASE)
REFERENCES = [re.compile(r"<ref[^>]*/>", ANY_CASE), re.compile(r"<ref[^>]*>.*?</ref>", ANY_CASE)]
TEMPLATE = re.compile(r"\{\{[^{}]*\}\}")
TABLE = re.compile(r"\{\|.*?\|\}", re.DOTALL)
LINK = re.compile(r"\[\[([^\[\]]*)\]\]")
NOT_TEXT = re.compile(r" *(?:file|image|category):", ANY_CASE)
WEB_LINK = re.compile(r"\[https?://[^\] ]* ([^\]]*)\]", ANY_CASE)
LINE_BREAK = re.compile(r"<br[^>]*>", ANY_CASE)
TAG = re.compile(r"</?[a-z][^>]*>", ANY_CASE)
EMPHASIS = re.compile("''+")

#: Braces as pairs, from the left; of three before an infobox, the last two are its own.
BRACES = re.compile(r"\{\{(?!\{\s*infobox)(\s*infobox)?|\}\}", ANY_CASE)
INFOBOX_MARKS = re.compile(r"\{\{|\}\}|\[\[|\]\]|\|")


def _until_unchanged(pattern: re.Pattern, replacement, text: str) -> str:
    changes = 1
    while changes:
        text, changes = pattern.subn(replacement, text)
    return text


def _link_text(link: re.Match) -> str:
    return "" if NOT_TEXT.match(link[1]) else link[1].rpartition("|")[2]


def _line_text(line: str) -> str:
    line = line.strip(WHITESPACE_AND_CONTROLS)
    line = line.strip("=") if line.startswith("=") and line.endswith("=") else line.lstrip("*#:;")
    return line.strip(WHITESPACE_AND_CONTROLS)


def plain_text(text: str) -> str:
    """The readable text of a page, one line per line that has any. Marks without a partner stay."""
    for pattern in (COMMENT, *REFERENCES):
        text = pattern.sub("", text)
    tables = 1
    while tables:
        text, tables = TABLE.subn("", _until_unchanged(TEMPLATE, "", text))
    text = _until_unchanged(LINK, _link_text, text)
    text = LINE_BREAK.sub(" ", WEB_LINK.sub(r"\1", text))
    text = EMPHASIS.sub("", TAG.sub("", text))
    return "\n".join(filter(None, map(_line_text, text.split("\n"))))


def infoboxes(text: str) -> Iterator[str]:
    """What stands between the braces of each infobox that is closed and lies in no other one."""
    opened, boxes = [], []
    for brace in BRACES.finditer(text):
        if brace[0] != "}}":
            opened.append((brace.start(), brace[1] is not None))
        elif opened:
            start, is_infobox = opened.pop()
            if is_infobox:
                while boxes and boxes[-1][0] > start:
                    boxes.pop()
                boxes.append((start, brace.end()))
    return (text[start + 2:end - 2] for start, end in boxes)


def infobox_fields(box: str) -> tuple[str, dict[str, str]]:
    """An infobox's type, and its fields with their markup. Of fields given twice, the last counts."""
    pieces, start, braces, brackets = [], 0, 0, 0
    for mark in INFOBOX_MARKS.finditer(box):
        if mark[0] == "|":
            if braces == brackets == 0:
                pieces.append(box[start:mark.start()])
                start = mark.end()
        elif mark[0] in ("{{", "}}"):
            braces += 1 if mark[0] == "{{" else -1
        else:
            brackets += 1 if mark[0] == "[[" else -1
    kind, *fields = [*pieces, box[start:]]
    named = (field.partition("=") for field in fields if "=" in field)
    return (kind.lstrip()[len("infobox"):].strip(WHITESPACE_AND_CONTROLS).lower(),
            {name.strip(WHITESPACE_AND_CONTROLS): value.strip(WHITESPACE_AND_CONTROLS) for name, _, value in named})
