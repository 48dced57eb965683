"""Plain statement of which units repeat earlier documents."""


def repeated(docs, window):
    """Mask of repeated units per document, for (id, sequence) pairs."""
    first = {}
    for doc_id, units in sorted(docs):
        for k in range(len(units) - window + 1):
            first.setdefault(tuple(units[k : k + window]), doc_id)
    out = {}
    for doc_id, units in docs:
        gone = [False] * len(units)
        for k in range(len(units) - window + 1):
            if first[tuple(units[k : k + window])] < doc_id:
                gone[k : k + window] = [True] * window
        out[doc_id] = gone
    return out
