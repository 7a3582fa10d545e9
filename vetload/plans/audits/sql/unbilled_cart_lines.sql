SELECT c.id, c.data_criacao, count(l.id_linha_carrinho) AS linhas,
       count(DISTINCT h.id) FILTER (l.tipo_linha = 'P') AS faturas,
       CASE WHEN linhas = 0 THEN 'sem_linha' WHEN faturas = 0 THEN 'sem_fatura' ELSE 'varias_faturas' END AS situacao
FROM cart_lines c
LEFT JOIN invoice_lines l ON l.id_linha_carrinho = c.id
LEFT JOIN ({{valid_invoices}}) h ON h.id = l.id_cabecalho
GROUP BY c.id, c.data_criacao
HAVING faturas <> 1
