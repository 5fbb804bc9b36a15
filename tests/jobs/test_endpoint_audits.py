"""Check the extraction audits against brute-force reference implementations."""

from collections import Counter

from sluicebox.plans.endpoints import audits
from tests.support.compare import assert_rows_equal
from tests.support.plain import (
    JsonNumber,
    group_by,
    match,
    parse_page_records,
    get_endpoint_pages,
    parse_json,
    records,
    text,
)


def test_page_completeness_audit(spark, data, monkeypatch):
    monkeypatch.setattr(audits, "PAGES_PER_BLOCK", 2)

    def parse_int(value):
        return (
            int(value.text)
            if isinstance(value, JsonNumber) and match(r"-?\d+", value.text)
            else -1
        )

    expected = []
    fetched_pages = get_endpoint_pages(
        data, "payments", "subscriptions", "subscription_payments", "transactions"
    )
    for run_id, pages in group_by(fetched_pages, lambda page: page["run_id"]).items():
        valid_pages = [page for page in pages if parse_page_records(page) is not None]
        ids = [
            text(record, "id")
            for page in valid_pages
            for _, record in parse_page_records(page)
        ]
        counts = len(ids), len(set(ids) - {None})
        first_body = parse_json(valid_pages[0]["body"]) if valid_pages else {}
        total_count = parse_int(first_body.get("totalCount"))
        page_size = parse_int(first_body.get("limit"))
        if total_count < 0 or page_size < 1:
            expected.append((run_id, None, None, [], *counts, None, False))
            continue
        expected_pages = range(1, -(-total_count // page_size) + 1)
        missing_pages = sorted(
            {*expected_pages} - {page["page_no"] for page in valid_pages}
        )
        missing_records = max(total_count - len(ids), 0)
        expected.append(
            (
                run_id,
                total_count,
                len(expected_pages),
                missing_pages,
                *counts,
                missing_records,
                not missing_records and not missing_pages,
            )
        )
    assert_rows_equal(audits.page_completeness_audit(spark, data.path), expected)


def test_run_audit_summary(spark, data):
    expected = []
    for endpoint, pages in group_by(
        data.rows("api_pages"), lambda page: page["endpoint"]
    ).items():
        attempts_by_page = group_by(
            pages, lambda page: (page["tenant"], page["run_id"], page["page_no"])
        )
        failed_runs = {
            key[:2]
            for key, attempts in attempts_by_page.items()
            if all(parse_page_records(page) is None for page in attempts)
        }
        parsed_pages = [parse_page_records(page) for page in pages]
        expected.append(
            (
                endpoint,
                len({key[:2] for key in attempts_by_page}),
                len(failed_runs),
                len(pages),
                parsed_pages.count(None),
                sum(len(page_records or []) for page_records in parsed_pages),
                sum(page["elapsed_ms"] or 0 for page in pages) / 1000,
                len({key[0] for key in attempts_by_page}),
                sorted({key[0] for key in failed_runs}),
                not failed_runs,
            )
        )
    assert_rows_equal(audits.run_audit_summary(spark, data.path), expected)


def test_schema_drift_report(spark, data):
    json_type_names = {
        type(None): "null",
        bool: "boolean",
        JsonNumber: "number",
        str: "string",
        list: "list",
        dict: "object",
    }
    expected = []
    for endpoint, pages in group_by(
        data.rows("api_pages"), lambda page: page["endpoint"]
    ).items():
        timestamped_records = [
            (page["fetched_at"], record)
            for page in pages
            for _, record in parse_page_records(page) or []
        ]
        fields = [
            (key, json_type_names[type(value)], ts)
            for ts, record in timestamped_records
            for key, value in record.items()
        ]
        fields_by_key_and_type = group_by(fields, lambda field: field[:2])
        for (key, json_type), occurrences in fields_by_key_and_type.items():
            has_mixed_types = (
                sum(
                    other_key == key and other_type != "null"
                    for other_key, other_type in fields_by_key_and_type
                )
                > 1
            )
            record_pct = 100 * len(occurrences) / len(timestamped_records)
            expected.append(
                (
                    endpoint,
                    key,
                    json_type,
                    len(occurrences),
                    record_pct,
                    min(occurrences)[2],
                    max(occurrences)[2],
                    has_mixed_types,
                )
            )
    assert_rows_equal(audits.schema_drift_report(spark, data.path), expected)


def test_record_id_audit(spark, data):
    expected = []
    for endpoint in audits.COUNTED_ENDPOINTS:
        records_by_tenant = group_by(
            records(data, endpoint), lambda entry: entry[0]["tenant"]
        )
        for tenant, tenant_records in records_by_tenant.items():
            id_counts = Counter(
                text(record, "id")
                for _, _, record in tenant_records
                if text(record, "id")
            )
            duplicate_id_count = sum(count > 1 for count in id_counts.values())
            counts = (
                len(tenant_records) - id_counts.total(),
                len(id_counts),
                duplicate_id_count,
                id_counts.total() - len(id_counts),
            )
            expected.append((endpoint, tenant, len(tenant_records), *counts))
    assert_rows_equal(audits.record_id_audit(spark, data.path), expected)


def test_child_fetch_backlog(spark, data):
    expected = []
    for parent, child in audits.CHILD_ENDPOINTS.items():
        pages_by_parent = group_by(
            get_endpoint_pages(data, child),
            lambda page: (page["tenant"], page["parent_id"]),
        )
        parent_keys = {
            (page["tenant"], text(record, "id"))
            for page, _, record in records(data, parent)
        }
        for tenant, parent_id in parent_keys:
            responses = [
                parse_page_records(page) for page in pages_by_parent[tenant, parent_id]
            ]
            if parent_id and all(response is None for response in responses):
                expected.append((tenant, child, parent_id, len(responses)))
    assert_rows_equal(audits.child_fetch_backlog(spark, data.path), expected)
