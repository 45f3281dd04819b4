"""A strict cycle must not shuffle its built documents unnecessarily."""

from nestloom.catalogue import CATALOGUE
from nestloom.plans import strict_sync
from nestloom.sinks.documents import write_documents
from tests.odd_catalogue import f2
from tests.support import get_executed_plan, collect_ids, june


def test_unblocked_cycle_does_not_shuffle_built_documents(
    source, target, marks, many_partitions, monkeypatch
):
    write_calls = []

    def spy_write_documents(update, collection, documents):
        write_calls.append(
            (collect_ids(documents), "Exchange" in get_executed_plan(documents))
        )
        return write_documents(update, collection, documents)

    monkeypatch.setattr(strict_sync, "write_documents", spy_write_documents)
    source.put("film_work", (f2, "Edited", "", 1.0, 1, june(30)))
    marks.save({"film_work": june(29)})
    strict_sync.run_strict_cycle(source, target, marks, CATALOGUE.watching("film_work"))
    assert write_calls == [([f2], False)]
