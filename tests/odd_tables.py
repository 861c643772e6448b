"""Generate small test tables that consist mostly of edge cases.

All data is synthetic, including the deliberately corrupted CSV and WARC files. Values are sampled from short
lists to produce duplicate rows, key collisions and timestamps that fall exactly on window boundaries.
"""

import gzip
import random
from datetime import UTC, datetime, timedelta

from pagekeep.operators.timeline import SLICE_SECONDS
from tests import plain
from tests.plain import DAY

SITES = "a.test www.a.test A.TEST:80 a.test:8080 b.test www.www.b.test c.test d.test bücher.test".split()
SCHEMES = ["http://", "http://", "https://", "HTTP://", ""]
PATHS = [
    "",
    "/",
    "/",
    "/club1",
    "/club12/a",
    "/club1/",
    "/club1/p.gif",
    "/Club1",
    "/a%_b",
    "/axxb",
    "?q=1",
    "/#top",
]
EDGE_CASE_URLS = [
    None,
    "",
    "http://",
    "http://www./a",
    "/path",
    "a.test/x ",
    "http://a.test/l\r\nb",
    "http://b.test/日記🌸:80",
]
INVALID_TIMESTAMPS = [
    None,
    "",
    "20010230120000",
    "20010101240000",
    "20010101120060",
    "00000101000000",
    "2001",
    "2001010112000",
]
BOUNDARY_TIMESTAMPS = "00010101000000 00010105000000 15821010000000 19691231235959 20010401023000 99991231235959".split()
RESPONSES = ["200"] * 10 + [
    "404",
    "404",
    "500",
    "301",
    "302",
    "503",
    "429",
    " 200\t",
    "\t404 ",
    "404.0",
    "",
    "-",
    None,
]
CATEGORIES = ["games", "Games ", "music", "", None, "a/b: c", "../up"]
LINKS = "p.gif ../p.gif /club1/./p.gif //b.test/ ?q=1 #x .. data:x HTTP://C.test/a/../ a//b".split()
SHORT_BODIES = [
    b"",
    b"\xff\xd8\xff\0",
    b"GIF89a",
    b"\x89PNG",
    b"%PDF-",
    b"\x0b <p>",
    b"WARC/1.0\r\n\r\n",
]
HTTP_HEADERS = [
    b"HTTP/1.0 200 OK\r\nContent-Type: image/gif",
    b"HTTP/1.1 301\r\nlocation:  /x ",
    b"ICY",
]

# Generated timestamps straddle the boundary between two timeline slices.
_BASE_EPOCH = 240 * SLICE_SECONDS
_OFFSETS = [
    days * DAY + seconds
    for days in (-400, -14, -7, -1, 0, 1, 2, 7, 60, 800)
    for seconds in (-1, 0, 1)
]
_BASE_DATETIME = datetime(2025, 3, 9, 6, tzinfo=UTC)
_FILE_NAMES = [
    "a.html",
    "b.JPG",
    ".png",
    "_u.gif",
    "h:80.css",
    "q.png?x=[1]",
    "日 記.txt",
    "d.js/index",
    "e.tar.pdf",
    "f.",
]


class _TableGenerator(random.Random):
    def url(self):
        if self.random() < 0.08:
            return self.choice(EDGE_CASE_URLS)
        return self.choice(SCHEMES) + self.choice(SITES) + self.choice(PATHS)

    def time(self):
        if self.random() < 0.15:
            return self.choice(INVALID_TIMESTAMPS + BOUNDARY_TIMESTAMPS)
        timestamp = plain.format_timestamp(
            datetime.fromtimestamp(_BASE_EPOCH + self.choice(_OFFSETS), UTC)
        )
        return self.choice([timestamp] * 8 + [f" {timestamp}\n", timestamp + "7"])

    def instant(self):
        minutes = self.choice(
            [0, 5, 10, 15, 20, 45, 60, 61, 3 * 24 * 60, 3 * 24 * 60 + 10]
        )
        return _BASE_DATETIME + timedelta(
            minutes=minutes, microseconds=self.choice([0, 0, 1])
        )

    def content(self):
        if self.random() < 0.4:
            return self.choice(SHORT_BODIES)
        tags = [
            f"<a HREF={quote}{self.url()}{quote}>"
            for quote in self.sample(["'", '"', ""], 2)
        ]
        tags += [f'<img src="{link}">' for link in self.sample(LINKS, 2)]
        return "".join(tags).encode() + b" caf\xe9 href=http://unclosed.test"

    def seed_row(self):
        link = f"{plain.LINK_PREFIX}{self.time()}{self.choice(['/'] * 12 + ['id_/'])}{self.url() or ''}"
        link = self.choice(
            [link] * 15 + [None, " " + link, link.replace("https", "http", 1)]
        )
        return {
            "collection_id": self.randint(1, 9),
            "url": self.url(),
            "category": self.choice(CATEGORIES),
            "archive_link": link,
        }

    def capture(self, payloads):
        url = self.url()
        timestamp = self.time()
        path = self.choice([*payloads, *payloads, "gone.html", "", None, "s0"])
        return {
            "url_origin": url,
            "capture_time": timestamp,
            "url_archive": self.choice(
                [None, f"{plain.LINK_PREFIX}{timestamp}id_/{url}"]
            ),
            "response": self.choice(RESPONSES),
            "file_path": path,
            "redirect_url": self.url(),
            "mimetype": self.choice(
                [
                    "text/html",
                    "TEXT/HTML; charset=x",
                    "image/gif",
                    " ;x",
                    "audio/midi",
                    None,
                ]
            ),
            "digest": self.choice(
                [plain.sha1_base32(payloads.get(path, b"")), "X", "Y", None]
            ),
            "byte_count": self.choice([None, -1, 0, 7, self.randint(1, 500)]),
            "indexed_at": self.instant(),
        }

    def variation(self, row, payloads):
        """Return a capture with the same URL and timestamp as `row` and all other fields regenerated."""
        return {
            **self.capture(payloads),
            "url_origin": row["url_origin"],
            "capture_time": row["capture_time"],
        }

    def faults(self, url):
        attempts = self.choices(
            [-1, 0, 1, 1, 1, 2, 2, 3, 3, 4, 2**40], k=self.choice([0, 0, 1, 4, 9])
        )
        return [
            (url, attempt, self.choice([None, 403, 429, 503])) for attempt in attempts
        ]

    def csv(self, columns, rows, separator):
        def format_cell(value):
            needs_quotes = (
                any(char in (value or "") for char in f'{separator}\r\n"')
                or self.random() < 0.1
            )
            return (
                '"' + (value or "").replace('"', '""') + '"'
                if needs_quotes
                else value or ""
            )

        headers = self.sample(list(columns), len(columns) - self.choice([0, 0, 0, 1]))
        lines = [
            headers,
            *(
                [format_cell(row.get(columns[header])) for header in headers]
                for row in rows
            ),
        ]
        lines += self.sample([[], ['x"y'], [""] * 9], 2)
        text = self.choice(["", "﻿"]) + self.choice(["\n", "\r\n"]).join(
            map(separator.join, lines)
        )
        return text + self.choice(["", "\n", '\n"cut off\nhere'])

    def warc(self, rows, payloads):
        members = [
            plain.build_warc_member({"WARC-Type": "warcinfo"}, b"software: none")
        ]
        for row in rows:
            body = self.choice(
                [
                    payloads.get(row["file_path"], b""),
                    gzip.compress(b"WARC/1.0", mtime=0),
                ]
            )
            http_headers = self.choice(HTTP_HEADERS)
            block = http_headers + self.choice([b"\r\n\r\n" + body] * 5 + [b""])
            headers = {
                "WARC-Type": self.choice(["response"] * 5 + ["request"]),
                "warc-target-uri": plain.escape_newlines(row["url_origin"])
                + self.choice(["", " "]),
                "WARC-Date": self.choice(
                    [plain.format_iso(plain.parse_timestamp(row["capture_time"]))] * 5
                    + ["2001-02-30T00:00:00Z"]
                ),
                "WARC-Block-Digest": "sha1:"
                + plain.sha1_base32(block + self.choice([b""] * 30 + [b"!"])),
                "WARC-Payload-Digest": "sha1:" + plain.sha1_base32(body),
            }
            members.append(
                plain.build_warc_member(
                    {name: headers[name] for name in headers if self.random() < 0.9},
                    block,
                )
            )
        return b"".join(members)


def build(seed: int) -> dict[str, list]:
    generator = _TableGenerator(seed)
    payloads = {
        f"s{i}/{name}": generator.content() for i in range(5) for name in _FILE_NAMES
    }
    captures = [generator.capture(payloads) for _ in range(700)]
    captures += generator.sample(captures, 40) + [
        generator.variation(row, payloads) for row in generator.sample(captures, 120)
    ]

    manifest_captures = generator.sample(captures, 150) + [
        generator.capture(payloads) for _ in range(30)
    ]
    manifest_captures += [
        generator.variation(row, payloads)
        for row in generator.sample(manifest_captures, 80)
    ]
    manifest_captures += [
        {
            **generator.capture(payloads),
            "url_origin": "http://down.test/",
            "response": "503",
        }
        for _ in range(14)
    ]
    manifests = [
        {
            **row,
            "manifest_id": generator.randint(1, 25),
            "collection_id": generator.choice([1, 2, 3, 4, 5, 99, None]),
            "fetched_at": generator.choice([generator.instant()] * 9 + [None]),
        }
        for row in manifest_captures
    ]
    manifests += generator.sample(manifests, 15)

    curated = [generator.seed_row() for _ in range(120)]
    curated += [
        {**row, "collection_id": 2} for row in generator.sample(curated, 15)
    ] + generator.sample(curated, 5)
    list_columns = {
        "URL": "url",
        "Category": "category",
        "Archive_Link": "archive_link",
        "Notes": "url",
    }
    list_csvs = [
        generator.csv(
            list_columns, [generator.seed_row() for _ in range(8)] + curated[:2], ";"
        )
        for _ in range(6)
    ]

    passthrough_columns = ("url_archive", "url_origin", "redirect_url", "response")
    manifest_columns = {
        "timestamp": "capture_time",
        "file": "file_path",
        "note": "mimetype",
        **{n: n for n in passthrough_columns},
    }
    file_names = [
        "a.csv",
        "_b.csv",
        "c: [1].csv",
        "d.csv",
        "e.csv",
        ".hidden.csv",
        "upper.CSV",
        "old/f.csv",
        "run.log",
    ]
    manifest_files = {
        name: generator.csv(
            manifest_columns,
            generator.sample(manifest_captures, 8) + generator.sample(captures, 4),
            ",",
        )
        for name in file_names
    }
    manifest_files |= {
        "empty.csv": "",
        "header.csv": "timestamp,file\n",
        "twice.csv": "file,file,File\nspare/named,x,y\n",
    }

    archived_captures = plain.filter_valid_captures(manifests)[:25]
    intact_warcs = [
        generator.warc(generator.sample(archived_captures, 8), payloads)
        for _ in range(7)
    ]
    corrupt_warcs = [
        b"",
        b"not gzip",
        intact_warcs[0][:-5],
        intact_warcs[1][:-8] + b"\0" * 8,
        intact_warcs[2]
        + plain.build_warc_member(
            {"WARC-Type": "response", "Content-Length": "3"}, b"four"
        )
        + intact_warcs[3],
        intact_warcs[3] + b"\0\0",
        intact_warcs[4]
        + plain.build_warc_member({"WARC-Target-URI": "broken\r\nline"}, b""),
    ]
    archive_urls = [
        f"{plain.LINK_PREFIX}{row['capture_time']}id_/{row['url_origin']}"
        for row in plain.filter_valid_captures(captures)
    ]
    archive_urls += [*plain.parse_requests(curated), "asked for by nobody"]
    extra_payloads = {"spare/named": b"kept", "spare/unnamed": b"orphan"}
    return {
        "collections": [
            (1, "one", "full", "DAY", False),
            (2, "../two", "FULL", "week", True),
            (3, None, "Download", None, None),
            (4, "one", "convert", "Week", True),
            (5, "", "full", "day", False),
            (6, "six", "full ", "day", False),
            (7, "seven", "download", "", True),
            (8, "eight", None, "year", None),
            (20, "idle", "full", None, None),
        ],
        "curated_urls": curated,
        "list_files": [
            (f"_list {i}.csv", text)
            for i, text in enumerate([*list_csvs, "URL;Link\nx;y\n", ""])
        ],
        "captures": captures,
        "manifests": manifests,
        "manifest_files": [
            (name, text, generator.instant()) for name, text in manifest_files.items()
        ],
        "payloads": [
            (path, content, generator.instant())
            for path, content in (payloads | extra_payloads).items()
        ],
        "page_reviews": [
            (
                day,
                generator.choice([*payloads, "gone.html"]),
                generator.choice([True, False, None]),
                _BASE_DATETIME + timedelta(day),
            )
            for day in range(90)
        ],
        "warc_files": [
            (f"_old/{i}.warc.gz", content)
            for i, content in enumerate(intact_warcs + corrupt_warcs)
        ],
        "remote_faults": [
            fault for url in archive_urls for fault in generator.faults(url)
        ],
    }
