-- The product group of loan_type_name and customer_type.
coalesce(
    MAP {'Микрозаем': 'Микрозайм',
         'Автокредит': 'Автокредит',
         'Ипотечный кредит': 'Ипотека',
         'Микрокредит': if(customer_type = '8', 'Микрокредит (ФЛ)', 'Микрокредит ИП')
    }[loan_type_name],
    'Другие кредиты')
