-- The heat map's periods, with their sessions and the limit of their colour scale.
SELECT * FROM (
    VALUES ('1D', 1, 3), ('5D', 5, 5), ('1M', 21, 8), ('3M', 63, 15), ('6M', 126, 15),
           ('1Y', 252, 25)
) AS period (period, n, scale_limit)
