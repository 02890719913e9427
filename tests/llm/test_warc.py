import gzip

from cohortspark.llm import warc
from cohortspark.session import new_folder

PAGES = [(1, "http://a/é ?x\n", "<p>one</p>"), (2, None, None), (3, "http://b", ""), (4, "u", "tail\r\n\r\nWARC/1.1\r\nWARC-Type: x\r\n\r\n"), (5, "u", "<p>one</p>"), (6, "u", "ü" * 9000), (7, "u", "<p>one</p>")]


def test_archives_read_back(spark):
    pages = spark.createDataFrame([(*p, "x") for p in PAGES], "page_id long, url string, html string, digest string")
    folder = new_folder(spark, "archive-test")
    warc.write_archives(pages.repartition(3), folder, records_per_file=2)
    rows = warc.read_archives(spark, folder).withColumn("page_id", warc.page_number("record_id")).withColumn("to", warc.page_number("refers_to")).collect()
    assert not [r for r in rows if r.reason]
    got = {r.page_id: r for r in rows}
    assert len(rows) == len(got) == len(PAGES)
    originals = {1: 7, 5: 7, 2: 3}
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        r = got[page_id]
        assert (r.payload_bytes, r.payload_digest, r.to) == (len(payload), warc.sha1_base32(payload), originals.get(page_id))
        assert r.record_type == ("revisit" if page_id in originals else "response")
        assert page_id in originals or bytes(r.payload) == payload
    empty = new_folder(spark, "archive-test")
    warc.write_archives(pages.limit(0), empty)
    assert warc.read_archives(spark, empty).count() == 0


def test_records_after_damage_are_recovered():
    records = [warc.build_record(n, "u", b"page %d " % n * 40, None, "2024-01-01T00:00:00Z") + warc.CLOSE for n in range(8)]
    for pack in (bytes, gzip.compress):
        # Damage made up for the test: a flipped byte, a cut-off record, junk between records, a cut-off end.
        parts = [bytearray(pack(r)) for r in records]
        parts[1][len(parts[1]) // 2] ^= 0xFF
        parts[3] = parts[3][: len(parts[3]) // 2]
        parts[5] = b"junk WARC/ \x1f\x8b\x08 junk" + parts[5]
        parts[7] = parts[7][:-9]
        data = b"".join(parts)
        found = list(warc.salvage(data))
        assert [f.fields["warc-record-id"] for f in found if f.fields] == [f"<urn:page:{n}>" for n in (0, 2, 4, 5, 6)]
        assert len([f for f in found if f.reason]) == 4
        # Records and gaps cover every byte once.
        assert [f.offset for f in found[1:]] == [f.offset + f.length for f in found[:-1]]
        assert found[0].offset == 0 and found[-1].offset + found[-1].length == len(data)
    assert list(warc.salvage(b"")) == []
