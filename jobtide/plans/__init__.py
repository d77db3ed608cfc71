"""End-to-end jobs (``jobs``) and the named queries over a data folder (``queries``)."""
