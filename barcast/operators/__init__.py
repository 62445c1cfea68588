"""DataFrame -> DataFrame operators.  Series operators key on ``feed_id`` and order by
``time_ms``; none of them keeps a whole series in one task."""
