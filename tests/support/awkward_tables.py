"""Generate small random input tables with many ties, nulls, duplicates, edge-case strings and malformed pages.

All names, reviews and data corruption are synthetic.
"""

import json
import random
from datetime import UTC, date, datetime, timedelta

from tests.support import site

IDS = [f"G{n}" for n in range(24)] + [
    "g1",
    "G1 ",
    "",
    "é",
    "😀",
    "\uffee",
    "007",
    "a:b",
]
POSTCODES = [
    f"{area}{n}{suffix}"
    for area in ("AB", "C")
    for n in (1, 22)
    for suffix in ("1AA", "2BB")
]
POSTCODES += [
    "ab11aa",
    "AB1",
    "9Z",
    "../raw",
    "x=1%20",
    "_a+b*",
    ".é:[1]",
    "A\t1",
    "?" * 300,
    "",
]
TEXTS = [
    "",
    " ",
    " padded ",
    'say "hi", twice',
    "line\nbreak",
    "cr\r\nlf",
    "cr\ralone",
    "\\N",
    "0012",
]
TEXTS += [
    "back\\slash\\",
    "#hash",
    "null",
    "Café",
    "Cafe\u0301",
    "谢谢 😞",
    '"',
    "\ufeffmark",
]
NAMES = [
    "Oak Surgery",
    "OAK surgery!",
    "Oaks Surgery",
    "Elm Surgery",
    "The Oak Surgery",
    "Ab",
    "X",
]
NAMES += ["Oak Surg", "Yew", "谢谢"]
ADDRESSES = ["1 High St", "1 high st.", "2 Low Rd", ""]
PHONES = [
    None,
    None,
    "",
    "12345",
    "0163 200 01",
    "(0163)20001",
    "0163 200 02",
    "0163 200 03",
]
WEBSITES = [
    "",
    "oak.example",
    "http://",
    "https://WWW.Oak.example/a",
    "x://oak.example:80",
]
WEBSITES += ["http://www.www.oak.example", "http://www.", "http://elm.example?a=://b"]
DAY_LABELS = [
    "monday",
    "tuesday",
    "friday",
    "saturday",
    "sunday",
    "Monday",
    "bank holiday",
    "",
]
OPENING_HOURS = [
    "8am to 6:30pm",
    "7:15AM TO 1pm 1pm to 9pm",
    "9am to 11am, 10am to 12pm 2pm to 3pm",
    None,
]
OPENING_HOURS += [
    "12am to 12am",
    "12:30am to 12:01pm",
    "8pm to 7am",
    "13am to 2pm",
    "08am to 2pm",
    "",
]
OPENING_HOURS += [
    "7:5am to 9am",
    "8am to 9am to 10am",
    "Closed",
    "6pm to 12am 1am to 2am",
    "8am  to 9am",
]
REVIEW_WORDS = "the phone Dr. app's nurse rude kind CALL booking café 谢谢 x1y online never wait".split()
POSTED_DATES = [
    "5 March 2024",
    "05 MARCH 2024",
    "5 Mar 2024",
    "31 February 2024",
    "1 May 0000",
    None,
]
POSTED_DATES += [
    "9 October 1582",
    "1 January 0001",
    "123 May 2024",
    "7 März 2024",
    "2 June 20245",
]
DISTANCES = [
    "0.4 miles away",
    "1 mile away",
    "Less than 0.1 miles away",
    "12miles away",
    None,
    "",
]
DISTANCES += ["1e3 miles away", "NaN miles away", "0.00001&nbsp;miles away"]
HTML_FRAGMENTS = [
    "Oak &amp; Ash",
    " A <b>B</b> ",
    "x<br>y,<BR/>z",
    "&nbsp;pad\u2003\n",
    "a<!-- c -->b",
    "",
]
HTML_FRAGMENTS += [
    "<script>'</p>'</script>ok",
    "one\r\ntwo",
    "1 < 2",
    "Review titled A Review titled B",
]
REPLIES = [
    None,
    None,
    "Thanks.",
    "Sorry.",
    "",
    "It HAS NOT YET REPLIED. ",
    "has not yet replied",
]


class _TestDataGenerator(random.Random):
    def pick(self, *choices):
        return self.choice(choices)

    def some(self, factory, max_count):
        return [factory() for _ in range(self.randint(0, max_count))]

    def surgery(self):
        return self.choice([None, "G0", "G0", "G0", "G0", *IDS])

    def instant(self, start=datetime(2025, 6, 22, tzinfo=UTC)):
        return start + timedelta(
            days=self.pick(-140, -53, 0, 0, 0, 1, 2, 9),
            hours=self.pick(0, 0, 1, 8, 13, 23),
            microseconds=self.pick(0, 0, 0, -1, 1, 1_800_500_000),
        )

    def with_repeats(self, rows):
        rows = rows + self.choices(rows, k=len(rows) // 5)
        self.shuffle(rows)
        return rows

    def damaged(self, html):
        truncate_at = html.rfind(">", 0, self.randint(0, len(html))) + 1
        corrupt_variants = [
            html[:truncate_at],
            html.replace("</li>", "", 1),
            html.replace("</p>", "</b></P >", 2),
            html.replace("</p>", "", 1),
            html.replace("tbody", "thead")
            .replace("non_catchment", "x")
            .replace("uk-list", "x"),
            html.replace("<li", "<LI").replace(" class=", " CLASS = "),
            None,
        ]
        return self.choice(corrupt_variants) if self.random() < 0.35 else html

    def card(self):
        surgery_id = self.surgery()
        return site.card(
            surgery_id,
            self.choice(NAMES + HTML_FRAGMENTS),
            self.pick(None, None, None, None, "", site.link("G1")),
            self.choice([None, *ADDRESSES, *HTML_FRAGMENTS]),
            self.choice(PHONES),
            self.choice(DISTANCES),
        )

    def review_item(self):
        if self.random() < 0.5:
            return site.review_item(self.pick(1, 5, None), reply=self.choice(REPLIES))
        return site.review_item(
            self.pick(None, 0, 3, 10, "4.5"),
            self.choice([None, *HTML_FRAGMENTS]),
            self.choice(POSTED_DATES),
            self.choice([None, "<ul><li>nested</li></ul>", *HTML_FRAGMENTS]),
            self.choice(REPLIES),
        )

    def hours_row(self):
        day = self.pick("Monday", "Mon<b>day</b>", " SUNDAY ", "Bank holiday", "", None)
        return day, self.pick("Closed", "8am&nbsp;to \n 1pm<br>2pm to 6pm", "", None)

    def response(self, url):
        if url.startswith(site.SEARCH_URL):
            html = site.build_search_html(
                self.some(self.card, 5), self.some(self.card, 3)
            )
        elif url.endswith(site.DETAILS_PATH):
            texts = (
                self.choice([None, "Oak Surgery", *HTML_FRAGMENTS]) for _ in range(2)
            )
            website = self.pick(None, "", "http://a.example/?a=1&amp;b=2")
            html = site.build_details_html(
                *texts, website, self.some(self.hours_row, 5)
            )
        else:
            html = site.build_reviews_html(*self.some(self.review_item, 7))
        status = self.choice([200] * 12 + [None, None, 203, 399, 400, 429, 599, 600])
        return {
            **site.page(url, self.damaged(html), status),
            "fetched_at": self.instant(),
        }

    def listing(self, postcode, position):
        surgery_id = self.surgery()
        return site.listing(
            postcode,
            position,
            surgery_id,
            name=self.choice(NAMES[:1] * 40 + TEXTS),
            nhs_url=site.link(
                self.pick(surgery_id, surgery_id, surgery_id, "G1", "G10")
            ),
            address=self.choice([None] * 20 + ADDRESSES + TEXTS),
            phone_number=self.choice([None] * 25 + PHONES + TEXTS),
            distance_miles=self.pick(None, 0.0, 0.00001, 0.4, 0.4, 0.43, 1.0, 1.1, 2e7),
            is_in_catchment=self.random() < 0.45,
        )

    def details(self, surgery_id):
        def make_hours_entry():
            return {
                "day": self.choice([None, *DAY_LABELS]),
                "hours": self.choice(OPENING_HOURS),
            }

        return site.details(
            surgery_id,
            name=self.choice(NAMES[:1] * 6 + NAMES),
            address=self.choice(ADDRESSES),
            website=self.choice([""] * 8 + WEBSITES + TEXTS[:6]),
            opening_times=self.some(make_hours_entry, 14),
        )

    def review(self, row_id):
        duplicate_text = "Pasted text, " * 7 + self.pick(
            "and more.", "AND \t\r\nmore. ", "and less"
        )
        random_text = " ".join(self.some(lambda: self.choice(REVIEW_WORDS), 12))
        days = self.pick(
            0, 0, 0, 0, 1, 90, 91, 200, 335, 366, 700, 731, 40000, -300, -3000
        )
        return site.review(
            row_id,
            self.pick("G0", "unlisted", self.surgery(), self.surgery(), self.surgery()),
            self.pick(None, None, 0, 1, 1, 2, 3, 4, 5, 5, 10),
            review_title=self.pick(None, None, None, "", "Phone", "On reception"),
            review_date=self.pick(None, date(2024, 7, 1) - timedelta(days=days)),
            review_content=self.pick(
                None, None, "", random_text, random_text, duplicate_text
            ),
            review_response=self.pick(
                None, None, "", "Thanks.", "thanks.", "😀", "\uffee"
            ),
            collected_at=self.instant(),
        )

    def csv_body(self):
        def format_field(value):
            text = "" if value is None else str(value)
            skip_quotes = (
                value != "" and not set(text) & set('",\r\n') and self.random() < 0.9
            )
            return (
                text
                if skip_quotes or value is None
                else '"' + text.replace('"', '""') + '"'
            )

        def make_record():
            values = self.listing("", 0) | {
                "distance_miles": self.pick(
                    None, "", 0.4, "007", "Less than 0.1", "1e3", "NaN"
                ),
                "is_in_catchment": self.pick("true", "FALSE", "True", "yes", "1", None),
            }
            fields = [format_field(values.get(column)) for column in columns]
            return ",".join(
                self.choice([fields] * 12 + [fields[1:], [*fields, ""], []])
            )

        columns = "name nhs_url address phone_number distance_miles is_in_catchment extra".split()
        columns = self.sample(["id", *self.sample(columns, self.pick(5, 7, 7))], k=6)
        line_end = self.pick("\n", "\r\n")
        return line_end.join(
            [",".join(columns), *self.some(make_record, 12)]
        ) + self.pick("", line_end)

    def json_body(self, factory, max_count):
        records = [
            {key: value for key, value in record.items() if self.random() < 0.95}
            for record in self.some(factory, max_count)
        ]
        body = json.dumps(
            records, indent=self.pick(None, 1), ensure_ascii=self.pick(True, False)
        )
        corrupt_variants = [
            "",
            body[:-1],
            body[: len(body) // 2],
            body + body,
            "{}",
            "[1]",
            "[null]",
            "[]",
        ]
        return self.choice(corrupt_variants) if self.random() < 0.2 else body

    def json_details(self):
        hours_by_day = {
            self.choice(DAY_LABELS): self.choice(OPENING_HOURS + TEXTS)
            for _ in range(5)
        }
        return self.details(self.surgery()) | {
            "opening_times": self.pick(None, {}, hours_by_day, hours_by_day)
        }

    def json_review(self):
        dates = [
            "05/03/2024",
            "5/3/2024",
            "31/02/2024",
            "2024-03-05",
            "01/01/0000",
            "09/10/1582",
        ]
        return {
            "id": self.surgery(),
            "rating": self.pick(None, 1, 4, 5, -3, 10, 4.0, 4.5, "5", True),
            "review_date": self.choice([None, "", *dates]),
            "other": {"id": "ignored"},
            **{
                f"review_{key}": self.choice([None, *TEXTS])
                for key in ("title", "content", "response")
            },
        }

    def raw_files(self):
        bodies = {
            "notes.txt": "stray",
            "AB11AA_gp_surgeries.csv.bak": self.csv_body(),
            "..": "x",
        }
        for postcode in POSTCODES:
            bodies[f"{postcode}_gp_surgeries.csv"] = self.choice(
                [""] + [self.csv_body()] * 12
            )
            bodies[f"{postcode}_surgery_details.json"] = self.json_body(
                self.json_details, 40
            )
            bodies[f"{postcode}_surgery_reviews.json"] = self.json_body(
                self.json_review, 30
            )
        return [
            {
                "file_name": name,
                "body": body,
                "modified_at": site.at(self.pick(0, 1, 2)),
            }
            for name, body in bodies.items()
            if self.random() < 0.93
        ]

    def request(self, request_id):
        postcode = self.choice(
            [None, " ", "AB11AA", "AB11AA", "NEW1", "NEW2", "NO1", *POSTCODES]
        )
        spaced_postcode = postcode and f" {postcode[:3]} {postcode[3:]}"
        return {
            "request_id": request_id,
            "postcode": self.pick(postcode, spaced_postcode),
            "requested_at": self.instant(),
        }

    def web_page(self, page_id):
        def make_nav_item():
            return self.pick(
                "<li>", "<li><a>", '<li><a href="/a&amp;b">', "<li><A HREF=/c>"
            ) + (self.choice(HTML_FRAGMENTS) + self.pick("</a></li>", "</li>", ""))

        html = f"<li>outside</li><nav><ul>{''.join(self.some(make_nav_item, 5))}</ul></nav><nav><li></nav>"
        return {"page_id": page_id, "html": self.damaged(html)}


def generate_edge_case_tables(seed):
    """Generate all input tables, keyed by table name."""
    generator = _TestDataGenerator(seed)
    urls = [
        site.SEARCH_URL + postcode
        for postcode in ("NEW1", "NEW2", f"X{site.REVIEWS_PATH}", *POSTCODES)
    ]
    urls += [
        site.link(surgery_id) + path
        for surgery_id in (None, *IDS)
        for path in (site.DETAILS_PATH, site.REVIEWS_PATH)
    ]
    hot_urls = [
        site.SEARCH_URL + "AB11AA",
        site.link("G0") + site.DETAILS_PATH,
        site.link("G0") + site.REVIEWS_PATH,
    ]
    urls.append("https://www.directory.example/help")
    refetched_urls = generator.choices(urls + hot_urls * 20, k=300)
    return {
        "postcode_requests": generator.with_repeats(
            [generator.request(n) for n in range(200)]
        ),
        "site_pages": [
            generator.response(url) for url in urls if generator.random() < 0.9
        ],
        "page_refetches": generator.with_repeats(
            [
                generator.response(url) | {"fetch_id": n - 20}
                for n, url in enumerate(refetched_urls)
            ]
        ),
        "raw_files": generator.raw_files(),
        "saved_listings": [
            generator.listing(postcode, position + 1)
            for postcode in POSTCODES
            for position in range(generator.pick(0, 1, 2, 3, 6, 9, 20))
        ],
        "saved_details": generator.with_repeats(
            [
                generator.details(surgery_id)
                for surgery_id in (None, "G0", "lost", "G2", *IDS[2:])
            ]
        ),
        "saved_reviews": [generator.review(n) for n in range(700)],
        "pages": [generator.web_page(n) for n in range(60)],
    }
