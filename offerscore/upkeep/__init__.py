"""Table maintenance: change data capture, history tracking, late-arriving labels and data erasure."""
