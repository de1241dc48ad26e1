"""Reports on the order star schema: lines, orders, customers, parts, nations and regions."""

JOBS = ()
