PIVOT (SELECT centro, periodo FROM ({{reported_rows}})) ON periodo USING count(*) ORDER BY centro
