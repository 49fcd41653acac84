"""A line-at-a-time framer used as the expected answer in tests.

It walks each file's lines in order with an explicit open/closed state, the way a single
reader would, so it shares no code with the distributed framing it checks.
"""

from __future__ import annotations

from collections import defaultdict

WS = "".join(chr(c) for c in range(0x21))


def clean(rows):
    """rows: iterable of (file_name, line_no, line). Returns {file: [(line_no, line, had_cr)]}."""
    seen = {}
    for file_name, line_no, line in rows:
        if file_name is None or line_no is None or line is None:
            continue
        seen[(file_name, line_no)] = line
    files = defaultdict(list)
    for (file_name, line_no), line in seen.items():
        had_cr = line.endswith("\r")
        files[file_name].append((line_no, line[:-1] if had_cr else line, had_cr))
    for lst in files.values():
        lst.sort()
    return files


def frame(rows, start="  <page>", end="  </page>"):
    """Records as {(file_name, record_seq): (record, complete, n_lines)}."""
    out = {}
    for file_name, lines in clean(rows).items():
        seq = -1
        current = None
        for _, line, _ in lines:
            if current is None:
                if line == start:
                    seq += 1
                    current = [line]
            else:
                current.append(line)
                if line == end:
                    out[(file_name, seq)] = (" ".join(x.strip(WS) for x in current), True, len(current))
                    current = None
        if current is not None:
            out[(file_name, seq)] = (" ".join(x.strip(WS) for x in current), False, len(current))
    return out


def tag(rows, start="  <page>", end="  </page>"):
    """{(file_name, line_no): (record_seq, line, is_start, is_end)} for lines inside records."""
    out = {}
    for file_name, lines in clean(rows).items():
        seq = -1
        open_ = False
        for line_no, line, _ in lines:
            if not open_:
                if line == start:
                    seq += 1
                    open_ = True
                    out[(file_name, line_no)] = (seq, line, True, False)
            else:
                is_end = line == end
                out[(file_name, line_no)] = (seq, line, False, is_end)
                if is_end:
                    open_ = False
    return out
