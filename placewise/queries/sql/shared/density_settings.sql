SELECT eps::DOUBLE AS eps, min_samples, eps || '/' || min_samples AS cohort
FROM (VALUES (0.2), (0.3), (0.5), (0.8)) radii(eps), (VALUES (3), (5), (10)) sizes(min_samples)
