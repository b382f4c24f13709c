-- The names of the months.
SELECT unnest(range(1, 13)) AS month_number,
       unnest(['Enero', 'Febrero', 'Marzo', 'Abril', 'Mayo', 'Junio',
               'Julio', 'Agosto', 'Septiembre', 'Octubre', 'Noviembre', 'Diciembre']) AS month_name
