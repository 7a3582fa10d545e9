SELECT classificacao, classificacao[:15] || '_Contagem' AS tabela_contagem,
       classificacao[:15] || '_Horas' AS tabela_horas, false AS colide
FROM ({{distinct_classes}})
