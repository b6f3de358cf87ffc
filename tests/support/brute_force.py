"""Pure-Python reference implementations of the page and file queries, independent of the library."""

import functools
import hashlib
import itertools
import json
import re
from collections import Counter, defaultdict
from datetime import datetime

from tests.support.html_tree import Element, has, has_class, parse
from tests.support.site import DETAILS_PATH, REVIEWS_PATH, SEARCH_URL
from tests.support.tables import read_rows

DAYS_OF_WEEK = "monday tuesday wednesday thursday friday saturday sunday".split()
LISTING_COLUMNS = (
    "id name nhs_url address phone_number distance_miles is_in_catchment".split()
)
CONTACT_COLUMNS = ["name", "address", "website"]
REVIEW_KEY_COLUMNS = ["rating", "review_title", "review_date", "review_content"]
REVIEW_COLUMNS = [*REVIEW_KEY_COLUMNS, "review_response"]
EMPTY_ELEMENT = Element(None)


def pick(row, keys):
    return {key: row.get(key) for key in keys}


def values(row, keys):
    return tuple(row[key] for key in keys)


def group_rows(rows, *keys):
    groups = defaultdict(list)
    for row in rows:
        groups[values(row, keys) if keys[1:] else row[keys[0]]].append(row)
    return groups


def parse_decimal(text):
    return (
        float(text)
        if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", text or "")
        else None
    )


def day(text, date_format):
    try:
        return datetime.strptime(text, date_format).date()
    except ValueError:
        return None


def build_opening_times_columns(hours):
    return {
        f"opening_times_{weekday}": (hours or {}).get(weekday)
        for weekday in DAYS_OF_WEEK
    }


def metrics(reviews):
    ratings = [
        review["rating"] for review in reviews if review["rating"] is not None
    ] or [0]
    return {
        "num_reviews": len(reviews),
        "avg_rating": sum(ratings) / len(ratings),
        "min_rating": min(ratings),
        "max_rating": max(ratings),
    }


def classify_url(url):
    matches = (
        url.startswith(SEARCH_URL),
        url.endswith(DETAILS_PATH),
        url.endswith(REVIEWS_PATH),
        True,
    )
    return ("search", "details", "reviews", "other")[matches.index(True)]


def _get_value_after_label(label, element):
    return element and [*(n for n in element.nodes() if not n.startswith(label)), ""][0]


def _parse_listing_card(item, is_in_catchment):
    def find_paragraph(id_substring):
        return item.first("p", lambda p: id_substring in p.attributes.get("id", ""))

    heading = item.first("h2", has_class("results__name")) or EMPTY_ELEMENT
    anchor = heading.first("a", has_class("nhsapp-open-in-webview"))
    distance = (
        _get_value_after_label("This organisation is", find_paragraph("distance_"))
        or ""
    )
    distance = distance.split("miles away")
    return {
        "id": find_paragraph("item_id_")
        and "".join(find_paragraph("item_id_").nodes()),
        "name": _get_value_after_label("navigates to more detail for", anchor),
        "nhs_url": anchor and anchor.attributes.get("href"),
        "address": _get_value_after_label(
            "Address for this organisation is", find_paragraph("address_")
        ),
        "phone_number": _get_value_after_label(
            "Phone number for this organisation is", find_paragraph("phone_")
        ),
        "distance_miles": (
            parse_decimal("".join(distance).strip()) if distance[1:] else None
        ),
        "is_in_catchment": is_in_catchment,
    }


def _parse_search_page(root):
    result_lists = [
        root.first("ol", has("id", f"{prefix}catchment_gps_list"))
        for prefix in ("", "non_")
    ]
    if not all(result_lists):
        return None
    return [
        _parse_listing_card(li, ol is result_lists[0])
        for ol in result_lists
        for li in ol.every("li", has_class("results__item"))
    ]


def _parse_details_page(root):
    table = root.first("table", has("id", "table_0"))
    if table and not table.first("tbody"):
        return None
    rows = table.first("tbody").every("tr") if table else []
    cells = [(row.first("th"), row.first("td")) for row in rows]
    name = root.first("h2", has_class("nhsuk-caption-xl")) or EMPTY_ELEMENT
    address = root.first("address", has("id", "address_panel_address")) or EMPTY_ELEMENT
    website = (
        root.first("a", has("id", "contact_info_panel_website_link")) or EMPTY_ELEMENT
    )
    return {
        "name": "".join(name.nodes()),
        "address": ", ".join(address.nodes()),
        "website": website.attributes.get("href", ""),
        "hours": {
            "".join(th.nodes()).lower(): re.sub(r"\s+", " ", " ".join(td.nodes()))
            for th, td in filter(all, cells)
        },
    }


def _parse_review(item):
    def find_text(tag, predicate):
        return item.first(tag, predicate) and item.first(tag, predicate).text().strip()

    rating = find_text(
        "p", lambda p: re.search(r"star-rating-\d+", p.attributes.get("id", ""))
    )
    rating = re.findall(r"Rated (\d+) star", rating or "")
    posted = find_text("p", lambda p: re.search("by .* - Posted on", p.only_text()))
    posted = re.findall(r"Posted on (\d{1,2} \w+ \d{4})", posted or "")
    title = find_text("h3", has_class("nhsuk-body-l"))
    reply = find_text("div", has("aria-label", "Organisation review response"))
    return {
        "rating": int(rating[0]) if rating else None,
        "review_title": title and re.sub(r"Review titled\s*", "", title).strip(),
        "review_date": day(posted[0], "%d %B %Y") if posted else None,
        "review_content": find_text("p", has_class("comment-text")),
        "review_response": (
            None if str(reply).lower().endswith("has not yet replied.") else reply
        ),
    }


def _parse_reviews_page(root):
    review_list = root.first("ol", has_class("nhsuk-list"))
    return review_list and [
        {"item_no": n, **_parse_review(li)}
        for n, li in enumerate(review_list.every("li"), 1)
    ]


def parse_response(response):
    """Return the response with its page ``kind``, parsed ``content`` and any rejection ``reason``."""
    kind = classify_url(response["url"])
    parsers = {
        "search": _parse_search_page,
        "details": _parse_details_page,
        "reviews": _parse_reviews_page,
    }
    if response["html"] is None or 400 <= (response["status"] or 200) <= 599:
        return {**response, "kind": kind, "content": None, "reason": "fetch"}
    content = parsers[kind](parse(response["html"])) if kind in parsers else None
    return {
        **response,
        "kind": kind,
        "content": content,
        "reason": "parse" if content is None else None,
    }


def parse_csv_records(body):
    """Parse CSV text into a list of fields per record. Unquoted empty fields become None."""
    records = []
    fields = []
    field = None
    in_quotes = False
    prev_char = ""
    for char, next_char in itertools.pairwise(body + "\n "):
        if char == '"' and (in_quotes or field is None or prev_char == '"'):
            field = (field or "") + ('"' if prev_char == '"' and not in_quotes else "")
            in_quotes = not in_quotes
        elif in_quotes or not (char in ",\n" or char + next_char == "\r\n"):
            field = (field or "") + char
        elif char != "\r":
            fields, field = [*fields, field], None
            if char == "\n":
                records = records + ([fields] if fields != [None] else [])
                fields = []
        prev_char = char
    return records


def parse_json_objects(body):
    try:
        parsed = json.loads(body)
    except ValueError:
        return None
    return (
        parsed
        if isinstance(parsed, list) and all(isinstance(o, dict) for o in parsed)
        else None
    )


def _parse_json_review(record):
    rating = record.get("rating")
    posted = record.get("review_date") or ""
    return pick(record, ["id", *REVIEW_COLUMNS]) | {
        "rating": rating if type(rating) is int else None,
        "review_date": day(posted, "%d/%m/%Y") if len(posted) == 10 else None,
    }


class ReferenceQueries:
    """Each public method returns the expected rows for the query of the same name."""

    def __init__(self, data_dir):
        self._table = functools.cache(functools.partial(read_rows, data_dir))
        self._pages = {p["url"]: parse_response(p) for p in self._table("site_pages")}
        fetches = {fetch["fetch_id"]: fetch for fetch in self._table("page_refetches")}
        self._fetches = [parse_response(fetch) for fetch in fetches.values()]
        self._saved = group_rows(self._table("saved_listings"), "postcode")
        requests = [
            request | {"postcode": (request["postcode"] or "").replace(" ", "")}
            for request in self._table("postcode_requests")
        ]
        self._requested = group_rows((r for r in requests if r["postcode"]), "postcode")

    def _accepted(self, kind, responses=None):
        responses = self._pages.values() if responses is None else responses
        return [r for r in responses if r["kind"] == kind and not r["reason"]]

    def _content(self, nhs_url, suffix):
        page = self._pages.get(f"{nhs_url}{suffix}") if nhs_url is not None else None
        return page["content"] if page and page["kind"] != "search" else None

    def _files(self, suffix):
        return {
            file["file_name"].removesuffix(suffix): file
            for file in self._table("raw_files")
            if file["file_name"].endswith(suffix)
        }

    @functools.cache
    def _json(self, kind):
        files = self._files(f"_surgery_{kind}.json").items()
        return {
            postcode: records
            for postcode, file in files
            if (records := parse_json_objects(file["body"])) is not None
        }

    def _is_finished(self, postcode):
        return postcode in self._json("details") and postcode in self._json("reviews")

    def extract_records(self):
        return [
            {
                "page_id": page["page_id"],
                "item_no": item_no,
                "link_text": li.first("a") and "".join(li.first("a").nodes()),
                "href": li.first("a") and li.first("a").attributes.get("href"),
            }
            for page in self._table("pages")
            for item_no, li in enumerate(
                (parse(page["html"] or "").first("nav") or EMPTY_ELEMENT).every("li"), 1
            )
        ]

    def extract_listings(self, responses=None):
        return [
            {
                "postcode": page["url"].removeprefix(SEARCH_URL),
                "position": position,
                **card,
            }
            for page in self._accepted("search", responses)
            for position, card in enumerate(
                (c for c in page["content"] if c["name"] and c["nhs_url"]), 1
            )
        ]

    def dropped_cards(self):
        return [
            pick(card, ["id", "is_in_catchment"])
            | {"postcode": page["url"].removeprefix(SEARCH_URL), "card_no": card_no}
            | {"reason": "no_name" if card["nhs_url"] else "no_link"}
            for page in self._accepted("search")
            for card_no, card in enumerate(page["content"], 1)
            if not (card["name"] and card["nhs_url"])
        ]

    def listing_counts(self):
        listings = group_rows(self.extract_listings(), "postcode")
        dropped = group_rows(self.dropped_cards(), "postcode")
        return [
            {
                "postcode": postcode,
                "num_listings": len(listings[postcode]),
                "num_in_catchment": sum(
                    row["is_in_catchment"] for row in listings[postcode]
                ),
                "num_dropped": len(dropped[postcode]),
            }
            for postcode in self._requested
        ]

    def extract_details(self):
        return [
            {
                "url": p["url"],
                **pick(p["content"], CONTACT_COLUMNS),
                "num_hours": len(p["content"]["hours"]),
            }
            for p in self._accepted("details")
        ]

    def extract_opening_times(self):
        return [
            {"url": page["url"], "day": label, "hours": hours}
            for page in self._accepted("details")
            for label, hours in page["content"]["hours"].items()
        ]

    def extract_reviews(self):
        return [
            {"url": p["url"], **item}
            for p in self._accepted("reviews")
            for item in p["content"]
        ]

    def rejected_pages(self):
        return [
            {**pick(page, ["url", "status", "reason"]), "page_kind": page["kind"]}
            for page in self._pages.values()
            if page["reason"] and page["kind"] != "other"
        ]

    def incremental_listings(self):
        page_listings = group_rows(self.extract_listings(), "postcode")
        return [
            row | {"source": "saved" if postcode in self._saved else "page"}
            for postcode in self._requested
            for row in self._saved.get(postcode) or page_listings[postcode]
        ]

    def postcodes_without_results(self):
        postcodes_with_results = {
            row["postcode"] for row in self.incremental_listings()
        }
        return [
            {
                "postcode": postcode,
                "reason": self._pages.get(SEARCH_URL + postcode, {}).get(
                    "reason", "missing"
                )
                or "empty",
                "num_requests": len({request["request_id"] for request in requests}),
                "last_requested_at": max(
                    request["requested_at"] for request in requests
                ),
            }
            for postcode, requests in self._requested.items()
            if postcode not in postcodes_with_results
        ]

    def collect_directory(self):
        listings = group_rows(self.incremental_listings(), "postcode")
        rows = []
        for postcode in self._requested:
            urls = [listing["nhs_url"] for listing in listings[postcode]]
            details = [
                content for url in urls if (content := self._content(url, DETAILS_PATH))
            ]
            reviews = [
                item for url in urls for item in self._content(url, REVIEWS_PATH) or ()
            ]
            rows.append(
                {
                    "postcode": postcode,
                    "source": listings[postcode][0]["source"] if urls else "none",
                    "num_listings": len(urls),
                    "num_details": len(details),
                    "num_hours": sum(len(record["hours"]) for record in details),
                    "num_reviews": len(reviews),
                    "num_rated": sum(item["rating"] is not None for item in reviews),
                }
            )
        return rows

    def _linked_reviews(self, listings):
        return [
            {"id": surgery_id, "nhs_url": url, **item}
            for surgery_id, url in group_rows(listings, "id", "nhs_url")
            if surgery_id is not None
            for item in self._content(url, REVIEWS_PATH) or ()
        ]

    def collect_surgery_reviews(self):
        return self._linked_reviews(self.incremental_listings())

    def _stamped_details(self, listings, key_columns):
        return [
            pick(row, key_columns)
            | pick(details, CONTACT_COLUMNS)
            | build_opening_times_columns(details["hours"])
            for row in listings
            if (details := self._content(row["nhs_url"], DETAILS_PATH))
        ]

    def attach_surgery_id(self):
        listing_groups = group_rows(
            self._table("saved_listings"), "id", "nhs_url"
        ).values()
        listings_with_id = [
            rows[0] for rows in listing_groups if rows[0]["id"] is not None
        ]
        return self._stamped_details(listings_with_id, ["id", "nhs_url"])

    def write_details_json(self):
        return self._stamped_details(self._table("saved_listings"), ["postcode", "id"])

    def write_reviews_json(self):
        return [
            pick(row, ["postcode", "id"]) | pick(item, REVIEW_COLUMNS)
            for row in self._table("saved_listings")
            for item in self._content(row["nhs_url"], REVIEWS_PATH) or ()
        ]

    def summary_from_pages(self):
        return [
            row
            | {
                "website": details["website"],
                **build_opening_times_columns(details["hours"]),
            }
            | metrics(self._content(row["nhs_url"], REVIEWS_PATH) or [])
            for row, *duplicates in group_rows(
                self.extract_listings(), "postcode", "id"
            ).values()
            if row["postcode"] in self._requested
            and row["id"] is not None
            and not duplicates
            if (details := self._content(row["nhs_url"], DETAILS_PATH))
        ]

    def read_listings_csv(self):
        rows = []
        for postcode, file in self._files("_gp_surgeries.csv").items():
            header, *records = parse_csv_records(file["body"]) or [[]]
            for row in (
                pick(dict(zip(header, r)), LISTING_COLUMNS)
                for r in records
                if len(r) == len(header)
            ):
                is_in_catchment = {"true": True, "false": False}.get(
                    str(row["is_in_catchment"]).lower()
                )
                typed_fields = {
                    "distance_miles": parse_decimal(row["distance_miles"]),
                    "is_in_catchment": is_in_catchment,
                }
                rows.append({"postcode": postcode, **row, **typed_fields})
        return rows

    def read_details_json(self):
        return [
            {
                "postcode": postcode,
                **pick(o, ["id", *CONTACT_COLUMNS]),
                **build_opening_times_columns(o.get("opening_times")),
            }
            for postcode, objects in self._json("details").items()
            for o in objects
        ]

    def read_reviews_json(self):
        files = self._json("reviews").items()
        return [
            {"postcode": postcode, **_parse_json_review(o)}
            for postcode, objects in files
            for o in objects
        ]

    def summarise_raw_folder(self):
        details = group_rows(self.read_details_json(), "postcode", "id")
        reviews = group_rows(self.read_reviews_json(), "postcode", "id")
        return [
            details[key][0] | listings[0] | metrics(reviews[key])
            for key, listings in group_rows(
                self.read_listings_csv(), "postcode", "id"
            ).items()
            if self._is_finished(key[0]) and key[1] is not None
            if len(listings) == len(details[key]) == 1
        ]

    def resume_collection(self):
        return [
            {
                **pick(row, ["postcode", "id", "nhs_url"]),
                "details_name": (self._content(row["nhs_url"], DETAILS_PATH) or {}).get(
                    "name"
                ),
                "website": (self._content(row["nhs_url"], DETAILS_PATH) or {}).get(
                    "website"
                ),
                "num_reviews": len(self._content(row["nhs_url"], REVIEWS_PATH) or ()),
            }
            for row in self.read_listings_csv()
            if not self._is_finished(row["postcode"])
        ]

    def consolidate_raw_reviews(self):
        files = self._files("_surgery_reviews.json")
        rows = []
        for surgery_id, reviews in group_rows(self.read_reviews_json(), "id").items():
            by_postcode = group_rows(reviews, "postcode")
            latest_postcode = max(
                sorted(by_postcode), key=lambda postcode: files[postcode]["modified_at"]
            )
            if surgery_id is not None:
                rows += [
                    row | pick(files[latest_postcode], ["modified_at"])
                    for row in by_postcode[latest_postcode]
                ]
        return rows

    def upsert_surgery_details(self):
        saved = group_rows(self._table("saved_details"), "id")
        upserts = {}
        for surgery_id, listings in group_rows(
            self._table("saved_listings"), "id"
        ).items():
            urls = [
                r["nhs_url"] + DETAILS_PATH
                for r in listings
                if self._content(r["nhs_url"], DETAILS_PATH)
            ]
            if urls and surgery_id is not None:
                latest_url = max(
                    sorted(urls), key=lambda url: self._pages[url]["fetched_at"]
                )
                action = "replaced" if surgery_id in saved else "inserted"
                upserts[surgery_id] = self._pages[latest_url]["content"] | {
                    "id": surgery_id,
                    "action": action,
                }
        unchanged = [
            row
            | {
                "action": "kept",
                "hours": {e["day"]: e["hours"] for e in row["opening_times"]},
            }
            for row in self._table("saved_details")
            if row["id"] not in upserts
        ]
        rows = [*upserts.values(), *unchanged]
        return [
            pick(row, ["id", *CONTACT_COLUMNS, "action"])
            | build_opening_times_columns(row["hours"])
            for row in rows
        ]

    def merge_review_archive(self):
        archive = group_rows(self._table("saved_reviews"), "id", *REVIEW_KEY_COLUMNS)
        rows = []
        incoming = self._linked_reviews(self._table("saved_listings"))
        for merge_key, items in group_rows(incoming, "id", *REVIEW_KEY_COLUMNS).items():
            reply = max(
                {item["review_response"] for item in items} - {None}, default=None
            )
            merged = pick(items[0], ["id", *REVIEW_KEY_COLUMNS]) | {
                "review_response": reply
            }
            if not archive[merge_key]:
                rows.append(merged | {"action": "inserted", "row_id": None})
            for saved in archive[merge_key]:
                if saved["review_response"] is None and reply is not None:
                    rows.append(
                        merged | {"action": "replied", "row_id": saved["row_id"]}
                    )
        return rows

    def listing_changes(self):
        def index_by_id(listings):
            by_position_desc = sorted(listings, key=lambda row: -row["position"])
            return {row["id"]: row for row in by_position_desc if row["id"] is not None}

        page_listings = group_rows(self.extract_listings(), "postcode")
        rows = []
        parsed_postcodes = {
            page["url"].removeprefix(SEARCH_URL) for page in self._accepted("search")
        }
        for postcode in parsed_postcodes & set(self._saved):
            before = index_by_id(self._saved[postcode])
            after = index_by_id(page_listings[postcode])
            for surgery_id in before | after:
                old, new = before.get(surgery_id), after.get(surgery_id)
                changed_fields = (
                    old
                    and new
                    and ",".join(f for f in sorted(LISTING_COLUMNS) if old[f] != new[f])
                )
                change = {
                    "postcode": postcode,
                    "id": surgery_id,
                    "change": (
                        "changed" if changed_fields else "removed" if old else "added"
                    ),
                    "changed_fields": changed_fields,
                    "old_position": old and old["position"],
                    "new_position": new and new["position"],
                }
                rows += [change] if changed_fields != "" else []
        return rows

    def opening_times_history(self):
        responses = self._accepted("details") + sorted(
            self._accepted("details", self._fetches),
            key=lambda fetch: fetch["fetch_id"],
        )
        rows = []
        for (url, observations), weekday in itertools.product(
            group_rows(responses, "url").items(), DAYS_OF_WEEK
        ):
            timeline = {
                r["fetched_at"]: r["content"]["hours"].get(weekday)
                for r in observations
            }
            runs = [
                list(run)
                for _, run in itertools.groupby(sorted(timeline), timeline.get)
            ]
            rows += [
                {
                    "url": url,
                    "day": weekday,
                    "version": version,
                    "hours": timeline[run[0]],
                    "valid_from": run[0],
                    "valid_to": next_run[0],
                    "num_observations": len(run),
                }
                for version, (run, next_run) in enumerate(
                    itertools.pairwise([*runs, [None]]), 1
                )
            ]
        return rows

    def review_page_changes(self):
        def get_review_keys(page, answered_only=False):
            items = [
                i
                for i in page["content"]
                if not answered_only or i["review_response"] is not None
            ]
            return {values(item, REVIEW_KEY_COLUMNS) for item in items}

        refetches = group_rows(self._accepted("reviews", self._fetches), "url")
        rows = []
        for old in self._accepted("reviews"):
            if newer_fetches := [
                f for f in refetches[old["url"]] if f["fetched_at"] > old["fetched_at"]
            ]:
                new = max(
                    newer_fetches,
                    key=lambda fetch: (fetch["fetched_at"], fetch["fetch_id"]),
                )
                keys_by_metric = {
                    "num_new": get_review_keys(new) - get_review_keys(old),
                    "num_gone": get_review_keys(old) - get_review_keys(new),
                    "num_kept": get_review_keys(old) & get_review_keys(new),
                    "num_newly_answered": (
                        get_review_keys(old) - get_review_keys(old, True)
                    )
                    & get_review_keys(new, True),
                }
                rows.append(
                    pick(new, ["url", "fetch_id"])
                    | {k: len(v) for k, v in keys_by_metric.items()}
                )
        return rows

    def markup_drift(self):
        reviews_by_date, rows = defaultdict(list), []
        for fetch in self._accepted("reviews", self._fetches):
            for item in fetch["content"]:
                reviews_by_date[fetch["fetched_at"].date()].append(item)
        for fetch_date, field in itertools.product(reviews_by_date, REVIEW_COLUMNS):
            non_null_flags = {
                date: [item[field] is not None for item in reviews_by_date[date]]
                for date in reviews_by_date
            }
            baseline_flags = [
                f
                for date in reviews_by_date
                if 1 <= (fetch_date - date).days <= 7
                for f in non_null_flags[date]
            ]
            fill_rate = sum(non_null_flags[fetch_date]) / len(
                non_null_flags[fetch_date]
            )
            baseline_rate = (
                sum(baseline_flags) / len(baseline_flags) if baseline_flags else None
            )
            rows.append(
                {
                    "fetch_date": fetch_date,
                    "field": field,
                    "num_items": len(non_null_flags[fetch_date]),
                    "num_filled": sum(non_null_flags[fetch_date]),
                    "fill_rate": fill_rate,
                    "baseline_rate": baseline_rate,
                    "drifted": fill_rate < (baseline_rate or 0) / 2,
                }
            )
        return rows

    def stream_new_reviews(self):
        distinct_keys = {
            (fetch["url"], *values(item, REVIEW_KEY_COLUMNS))
            for fetch in self._accepted("reviews", self._fetches)
            for item in fetch["content"]
        }
        return [
            dict(zip(["url", *REVIEW_KEY_COLUMNS], key))
            for key in distinct_keys
            if key[1:] != (None,) * 4
        ]

    def stream_latest_details(self):
        sort_columns = ["url", "fetched_at", "fetch_id"]
        sorted_fetches = sorted(
            self._accepted("details", self._fetches),
            key=lambda f: values(f, sort_columns),
        )
        return [
            pick(fetch, sort_columns)
            | pick(fetch["content"], CONTACT_COLUMNS)
            | build_opening_times_columns(fetch["content"]["hours"])
            for fetch in {fetch["url"]: fetch for fetch in sorted_fetches}.values()
        ]

    def _current_pages(self):
        responses = (
            r for r in (*self._pages.values(), *self._fetches) if not r["reason"]
        )
        sorted_responses = sorted(
            responses, key=lambda r: (r["fetched_at"], r.get("fetch_id", -1e30))
        )
        return {response["url"]: response for response in sorted_responses}

    def stream_summary_upkeep(self):
        pages, rows = self._current_pages(), []
        listings = self.extract_listings(pages.values())
        for row, *duplicates in group_rows(listings, "postcode", "id").values():
            urls = (
                SEARCH_URL + row["postcode"],
                row["nhs_url"] + DETAILS_PATH,
                row["nhs_url"] + REVIEWS_PATH,
            )
            _, details, reviews = source_pages = [pages.get(url) for url in urls]
            if row["id"] is not None and not duplicates and details:
                row |= pick(details["content"], ["website"])
                row |= build_opening_times_columns(details["content"]["hours"])
                row |= metrics(reviews["content"] if reviews else [])
                rows.append(
                    row
                    | {
                        "updated_at": max(
                            page["fetched_at"] for page in source_pages if page
                        )
                    }
                )
        return rows

    def refresh_saved_listings(self):
        pages = self._current_pages()
        return [
            row
            | pick(pages[SEARCH_URL + row["postcode"]], ["fetched_at"])
            | {"action": "replaced" if row["postcode"] in self._saved else "inserted"}
            for row in self.extract_listings(pages.values())
        ] + [
            row | {"action": "kept", "fetched_at": None}
            for row in self._table("saved_listings")
            if SEARCH_URL + row["postcode"] not in pages
        ]

    def compact_fetch_log(self):
        def get_comparable_content(fetch):
            if fetch["kind"] == "search":
                return self.extract_listings([fetch])
            return fetch["html" if fetch["kind"] == "other" else "content"]

        successful_fetches = [
            fetch for fetch in self._fetches if fetch["reason"] != "fetch"
        ]
        valid_fetches = [
            fetch
            for fetch in successful_fetches
            if fetch["kind"] == "other" or not fetch["reason"]
        ]
        valid_fetches.sort(key=lambda fetch: values(fetch, ["fetched_at", "fetch_id"]))
        return [
            pick(run[0], ["url", "fetch_id", "fetched_at"])
            | {
                "version": version,
                "page_kind": run[0]["kind"],
                "num_responses": len(run),
            }
            | {"html_sha256": hashlib.sha256(run[0]["html"].encode()).hexdigest()}
            | {"last_seen_at": run[-1]["fetched_at"]}
            for fetches in group_rows(valid_fetches, "url").values()
            for version, run in enumerate(
                (
                    list(r)
                    for _, r in itertools.groupby(fetches, get_comparable_content)
                ),
                1,
            )
        ]

    def rerun_named_postcodes(self):
        files, rows = self._files("_gp_surgeries.csv"), []
        file_listings = group_rows(self.read_listings_csv(), "postcode")
        page_listings = group_rows(self.extract_listings(), "postcode")
        for postcode in self._requested:
            listings = (file_listings if postcode in files else page_listings)[postcode]
            details = [self._content(row["nhs_url"], DETAILS_PATH) for row in listings]
            num_reviews = sum(
                len(self._content(row["nhs_url"], REVIEWS_PATH) or ())
                for row in listings
            )
            failure_conditions = {
                "no_listings": not listings,
                "bad_ids": len({row["id"] for row in listings} - {None})
                < len(listings),
                "no_details": not all(details),
                "disagreement": any(
                    content and row[field] not in (None, content[field])
                    for row, content in zip(listings, details)
                    for field in ("name", "address")
                ),
            }
            outcome = next(
                filter(failure_conditions.get, failure_conditions), "published"
            )
            rows.append(
                {
                    "postcode": postcode,
                    "source": (
                        "file" if postcode in files else "page" if listings else "none"
                    ),
                    "num_listings": len(listings),
                    "num_details": sum(map(bool, details)),
                    "num_reviews": num_reviews,
                    "outcome": outcome,
                    "published_reviews": num_reviews if outcome == "published" else 0,
                }
            )
        return rows

    def surgery_register(self):
        listings, rows = [], []
        for url_listings in group_rows(
            self._table("saved_listings"), "nhs_url"
        ).values():
            ids = {row["id"] for row in url_listings} - {None}
            listings += [row for row in url_listings if row["id"] is not None]
            if len(ids) == 1:
                listings += [
                    r | {"id": min(ids), "lost": 1}
                    for r in url_listings
                    if r["id"] is None
                ]
        details = group_rows(self._table("saved_details"), "id")
        for surgery_id, surgery_listings in group_rows(listings, "id").items():
            sources = dict.fromkeys(LISTING_COLUMNS[1:5], surgery_listings) | {
                "website": details[surgery_id]
            }
            value_counts = {
                f: Counter(r[f] for r in records if r[f])
                for f, records in sources.items()
            }
            rows.append(
                {
                    f: max(sorted(counts), key=counts.get, default=None)
                    for f, counts in value_counts.items()
                }
                | {
                    "id": surgery_id,
                    "num_postcodes": len(group_rows(surgery_listings, "postcode")),
                }
                | {
                    "conflicting_fields": ",".join(
                        f for f in value_counts if len(value_counts[f]) > 1
                    )
                }
                | {"num_recovered": sum("lost" in row for row in surgery_listings)}
            )
        return rows


@functools.cache
def brute_force(data_dir):
    return ReferenceQueries(data_dir)
