"""Test data builders for directory pages and records. All data is synthetic."""

from datetime import UTC, datetime, timedelta

SEARCH_URL = "https://www.directory.example/service-search/find-a-gp/results/"
DETAILS_PATH = "/contact-details-and-opening-times"
REVIEWS_PATH = "/ratings-and-reviews"


def at(hours=0.0):
    return datetime(2025, 6, 2, tzinfo=UTC) + timedelta(hours=hours)


def link(surgery):
    return f"https://www.directory.example/gp/{surgery}"


def _format_optional(template, value):
    return "" if value is None else template.format(value)


def card(
    surgery,
    name="Oak Surgery",
    url=None,
    address="1 High St",
    phone=None,
    distance=None,
):
    url = link(surgery) if url is None else url
    return "".join(
        [
            '<li class="card results__item">',
            _format_optional('<p id="item_id_0">{}</p>', surgery),
            f'<h2 class="results__name"><a class="nhsapp-open-in-webview" href="{url}">',
            f"<span>navigates to more detail for</span> {name}</a></h2>",
            _format_optional(
                '<p id="address_0"><i>Address for this organisation is</i>{}</p>',
                address,
            ),
            _format_optional(
                '<p id="phone_0"><i>Phone number for this organisation is</i>{}</p>',
                phone,
            ),
            _format_optional(
                '<p id="distance_0"><i>This organisation is</i> {}</p>', distance
            ),
            "</li>",
        ]
    )


def build_search_html(catchment_cards=(), non_catchment_cards=()):
    return (
        f'<ol id="catchment_gps_list">{"".join(catchment_cards)}</ol>'
        f'<ol id="non_catchment_gps_list">{"".join(non_catchment_cards)}</ol>'
    )


def build_details_html(name="Oak Surgery", address="1 High St", website=None, hours=()):
    rows = "".join(
        f"<tr>{_format_optional('<th>{}</th>', day)}{_format_optional('<td>{}</td>', text)}</tr>"
        for day, text in hours
    )
    return "".join(
        [
            _format_optional('<h2 class="nhsuk-caption-xl">{}</h2>', name),
            _format_optional(
                '<address id="address_panel_address">{}</address>', address
            ),
            _format_optional(
                '<a id="contact_info_panel_website_link" href="{}">Site</a>', website
            ),
            f'<table id="table_0"><tbody>{rows}</tbody></table>' if hours else "",
        ]
    )


def review_item(rating=None, title=None, posted=None, content=None, reply=None):
    return "".join(
        [
            "<li>",
            _format_optional(
                '<h3 class="nhsuk-body-l"><span>Review titled</span> {}</h3>', title
            ),
            _format_optional(
                '<p id="star-rating-1">Rated {} stars out of 5</p>', rating
            ),
            _format_optional("<p>by Anonymous - Posted on {}</p>", posted),
            _format_optional('<p class="comment-text">{}</p>', content),
            _format_optional(
                '<div aria-label="Organisation review response">{}</div>', reply
            ),
            "</li>",
        ]
    )


def build_reviews_html(*items):
    return f'<ol class="nhsuk-list">{"".join(items)}</ol>'


def page(url, html, status=200, hours=0.0, **extra_fields):
    return {
        "url": url,
        "html": html,
        "status": status,
        "fetched_at": at(hours),
        **extra_fields,
    }


def listing(postcode, position, surgery, **changes):
    return {
        "postcode": postcode,
        "position": position,
        "id": surgery,
        "name": "Oak Surgery",
        "nhs_url": link(surgery),
        "address": "1 High St",
        "phone_number": None,
        "distance_miles": None,
        "is_in_catchment": True,
        **changes,
    }


def details(surgery, **changes):
    return {
        "id": surgery,
        "name": "Oak Surgery",
        "address": "1 High St",
        "website": "",
        "opening_times": [],
        **changes,
    }


def review(row_id, surgery, rating=None, **changes):
    return {
        "row_id": row_id,
        "id": surgery,
        "rating": rating,
        "collected_at": at(),
        **changes,
    }
