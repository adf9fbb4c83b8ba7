-- Every deadline of a recording has passed by the wall clock too.
FROM {{absent_event_stream}}
