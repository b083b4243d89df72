"""DataFrame transformations: the cleaning rules, business tables, reports and audits."""
