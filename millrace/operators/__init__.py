"""DataFrame-to-DataFrame operators, one module per kind of input.

``words`` (token counts and reports), ``transactions`` (customers and
deliveries of transactions), ``records`` (key/value, year/temperature and
timed-event lines), ``lookup`` (code-to-name joins), ``sensors``,
``patients`` (layout checks and pseudonymization), ``images`` (content
digests and duplicates) and ``weather`` (fixed-width daily readings); plus
shared building blocks: ``latest`` (newest or first row per key),
``ordering`` (global positions), ``skew`` (joins that split off heavy keys)
and ``staging`` (keeping parsed columns from being re-evaluated).
"""
