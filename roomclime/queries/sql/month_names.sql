-- The months as the report names them.
SELECT unnest(range(1, 13))::INT AS month_of_year,
       unnest(['Enero', 'Febrero', 'Marzo', 'Abril', 'Mayo', 'Junio', 'Julio', 'Agosto',
               'Septiembre', 'Octubre', 'Noviembre', 'Diciembre']) AS month_name
