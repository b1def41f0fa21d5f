"""Reference implementation of the feed jobs, using Python's XML parser to compute expected results."""

import hashlib
import re
from xml.etree import ElementTree

from tests.support import read_rows


def parse_feed_entries(xml):
    try:
        root = ElementTree.fromstring(xml or "")
    except ElementTree.ParseError:
        return None
    return root.findall("{*}entry") if root.tag.rpartition("}")[2] == "feed" else None


def get_entry_text(entry, tag):
    return entry.findtext(f"{{*}}{tag}", "").strip()


def read_sorted_polls(data_dir):
    polls_by_id = {poll["poll_id"]: poll for poll in read_rows(data_dir, "feed_polls")}
    return sorted(
        polls_by_id.values(), key=lambda poll: (poll["polled_at"], poll["poll_id"])
    )


def parse_company_name_and_cik(title):
    """Parse the name and CIK from ``8-K - NAME (DIGITS) (ROLE)``, using the rightmost valid split."""
    if title.startswith("8-K - ") and title.endswith(")"):
        for split_index in reversed(range(len("8-K - "), len(title))):
            cik, separator, _ = title[split_index + 2 : -1].partition(") (")
            if (
                title[split_index : split_index + 2] == " ("
                and separator
                and cik.isascii()
                and cik.isdigit()
            ):
                return title[len("8-K - ") : split_index], cik
    return None


def has_period(filing):
    filed_date = filing["filed_date"]
    return len(filed_date) < 10 or bool(re.match(r"[0-9]+-[0-9]+(-|\Z)", filed_date))


def listings(data_dir):
    event_types = {
        row["item_code"]: row["event_type"] for row in read_rows(data_dir, "item_codes")
    }
    for poll in read_sorted_polls(data_dir):
        for position, entry in enumerate(
            parse_feed_entries(poll["xml"]) or [], start=1
        ):
            name_and_cik = parse_company_name_and_cik(get_entry_text(entry, "title"))
            accession_match = re.fullmatch(
                r"accession-number=(.+)", get_entry_text(entry, "id")
            )
            if not (name_and_cik and accession_match):
                continue
            items = re.findall(r"Item (\d\.\d\d)", get_entry_text(entry, "summary"))
            links = [link.get("href", "") for link in entry.findall("{*}link")]
            yield poll | {
                "entry_position": position,
                "filing_id": hashlib.md5(accession_match[1].encode()).hexdigest(),
                "company_name": name_and_cik[0],
                "cik": name_and_cik[1],
                "form_type": "8-K",
                "filed_date": get_entry_text(entry, "updated")[:10],
                "filed_datetime": get_entry_text(entry, "updated"),
                "accession_number": accession_match[1],
                "filing_url": links[0] if links else "",
                "items": items,
                "item_code": items[0] if items else "UNKNOWN",
                "event_type": (
                    event_types.get(items[0], "OTHER") if items else "UNKNOWN"
                ),
                "ingested_at": poll["polled_at"].isoformat(timespec="seconds"),
            }


def deduplicate_listings(data_dir):
    first_listings = {}
    for listing in listings(data_dir):
        first_listings.setdefault(listing["filing_id"], listing)
    return list(first_listings.values())


def unseen_filings(data_dir):
    seen_ids = {row["filing_id"] for row in read_rows(data_dir, "seen_filings")}
    return [
        filing
        for filing in deduplicate_listings(data_dir)
        if filing["filing_id"] not in seen_ids
    ]


def scored_filings(data_dir):
    taxonomy = {row["event_type"]: row for row in read_rows(data_dir, "event_taxonomy")}
    lexicon = {
        row["word"]: row["polarity"] for row in read_rows(data_dir, "sentiment_lexicon")
    }
    for filing in unseen_filings(data_dir):
        event = taxonomy[filing["event_type"]]
        text = event["template"].replace("{company}", filing["company_name"])[:4800]
        polarities = [
            lexicon.get(word.lower()) for word in re.findall(r"[^\W\d_]+", text)
        ]
        positive_count = polarities.count("POSITIVE")
        negative_count = polarities.count("NEGATIVE")
        candidates = [
            (1, "NEUTRAL", "NEUTRAL"),
            (negative_count - positive_count, "NEGATIVE", "BEARISH"),
            (positive_count - negative_count, "POSITIVE", "BULLISH"),
            (2 * min(positive_count, negative_count), "MIXED", "WATCH"),
        ]
        _, label, signal = max(candidates, key=lambda candidate: candidate[0])
        yield filing | event | {"sentiment_label": label, "trading_signal": signal}


def signals(data_dir):
    return filter(has_period, scored_filings(data_dir))


def relayed_filings(data_dir):
    streamed_ids = {row["filing_id"] for row in read_rows(data_dir, "filings")}
    for filing in scored_filings(data_dir):
        if filing["filing_id"] not in streamed_ids:
            should_alert = (
                filing["severity_score"] >= 4 and filing["trading_signal"] == "BEARISH"
            )
            yield filing | {
                "arrived_at": filing["polled_at"],
                "alert_count": int(should_alert),
            }


def understated(data_dir):
    severity_by_event = {
        r["event_type"]: r["severity_score"]
        for r in read_rows(data_dir, "event_taxonomy")
    }
    severity_by_item = {
        r["item_code"]: severity_by_event[r["event_type"]]
        for r in read_rows(data_dir, "item_codes")
    }
    for filing in deduplicate_listings(data_dir):
        items = filing["items"]
        top_item = max(
            items, key=lambda item: severity_by_item.get(item, 1), default=None
        )
        if items and top_item != items[0]:
            yield filing | {
                "item_count": len(set(items)),
                "first_item_code": items[0],
                "first_severity": severity_by_item.get(items[0], 1),
                "top_item_code": top_item,
                "top_severity": severity_by_item[top_item],
            }


def health(data_dir):
    last_poll_by_feed = {}
    for poll in read_sorted_polls(data_dir):
        entries = parse_feed_entries(poll["xml"])
        if entries is None:
            null_metrics = dict.fromkeys(
                ["id_count", "new_count", "gap_seconds", "may_have_missed"]
            )
            yield poll | null_metrics | {
                "status": "NO_ANSWER" if poll["xml"] is None else "UNREADABLE"
            }
            continue
        entry_ids = {get_entry_text(entry, "id") for entry in entries} - {""}
        prev_polled_at, prev_ids = last_poll_by_feed.get(poll["feed_id"], (None, set()))
        last_poll_by_feed[poll["feed_id"]] = poll["polled_at"], entry_ids
        yield poll | {
            "status": "OK",
            "id_count": len(entry_ids),
            "new_count": len(entry_ids - prev_ids),
            "gap_seconds": prev_polled_at
            and int((poll["polled_at"] - prev_polled_at).total_seconds()),
            "may_have_missed": bool(
                prev_polled_at and entry_ids and not entry_ids & prev_ids
            ),
        }
