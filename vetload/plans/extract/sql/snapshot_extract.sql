{{sales_extract}}
